"""Queries on the portal's pages and on the state of both landing folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hazelot.operators import links, manifests, profiling
from hazelot.operators.columns import union_batches
from hazelot.operators.manifests import filter_by_suffix
from hazelot.operators.tuning import repartition_if_small
from hazelot.plans.car_files import normalize_car_header
from hazelot.queries.dataset import ARCHIVES, read_table
from hazelot.schemas import AIR_FILE_SCHEMA, CAR_FILE_SCHEMA
from hazelot.sources.landing import list_archive
from hazelot.sources.pieces import read_chunks


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all links from each portal page, numbered in order of appearance."""
    return links.extract_links(
        repartition_if_small(
            read_table(spark, data_dir, "portal_pages").select("page_id", "body")
        )
    )


def download_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dry-run download plan with each CSV link's target file and the reason to fetch or skip it."""
    existing_files = read_table(spark, data_dir, "pm25_files")
    return links.build_download_plan(
        links.filter_links(page_links(spark, data_dir)), existing_files
    )


LANDED_FILES_SQL = """
SELECT 'pm25' AS dataset, file_name, octet_length(content) AS size_bytes, modified_at FROM pm25_files
UNION ALL
SELECT 'cars', file_name, octet_length(content), modified_at FROM car_files
"""


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in both landing folders."""
    listings = (
        list_archive(read_table(spark, data_dir, archive)).withColumn(
            "dataset", lit(dataset)
        )
        for dataset, archive in ARCHIVES.items()
    )
    return union_batches(listings).select(
        "dataset", "file_name", "size_bytes", "modified_at"
    )


PENDING_FILES_SQL = f"""
SELECT * FROM ({LANDED_FILES_SQL}) raw
WHERE file_name LIKE '%.csv' AND NOT EXISTS (
    SELECT 1 FROM transformed_files done
    WHERE done.dataset = raw.dataset AND done.file_name = 'transformed_' || raw.file_name)
"""


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw CSV files that have not been transformed yet."""
    transformed_files = read_table(spark, data_dir, "transformed_files")
    return manifests.get_pending_files(
        landed_files(spark, data_dir), transformed_files, by=["dataset"]
    )


READY_FILES_SQL = f"""
SELECT done.dataset, done.file_name, raw.file_name AS raw_name, done.modified_at
FROM transformed_files done JOIN ({LANDED_FILES_SQL}) raw
  ON done.dataset = raw.dataset AND done.file_name = 'transformed_' || raw.file_name
"""


def ready_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transformed files that are ready to load, meaning their raw file still exists."""
    transformed_files = read_table(spark, data_dir, "transformed_files")
    ready_df = manifests.get_ready_files(
        landed_files(spark, data_dir), transformed_files, by=["dataset"]
    )
    return ready_df.select("dataset", "file_name", "raw_name", "modified_at")


def inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each air-quality file."""
    return profiling.infer_types(_read_csv_chunks(spark, data_dir, "pm25"))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the header layouts in both landing folders and how each differs from the declared schema."""
    drift_by_dataset = {
        "pm25": profiling.detect_header_drift(
            _read_csv_chunks(spark, data_dir, "pm25"), list(AIR_FILE_SCHEMA)
        ),
        "cars": profiling.detect_header_drift(
            _read_csv_chunks(spark, data_dir, "cars"),
            list(CAR_FILE_SCHEMA),
            normalize_car_header,
        ),
    }
    return union_batches(
        layouts.select(lit(dataset).alias("dataset"), "*")
        for dataset, layouts in drift_by_dataset.items()
    )


def _read_csv_chunks(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    return read_chunks(filter_by_suffix(read_table(spark, data_dir, ARCHIVES[dataset])))
