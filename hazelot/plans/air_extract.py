"""Download a portal's air-quality files that are not yet in the landing folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, sha2, when

from hazelot.operators.links import (
    exclude_names,
    extract_links,
    filter_links,
    get_new_downloads,
)
from hazelot.operators.tuning import repartition_if_small
from hazelot.sources.landing import list_files
from hazelot.sources.portal import HttpPortal, Portal


def download_new_files(
    pages: DataFrame, portal: Portal, landing_folder: str
) -> DataFrame:
    """Download new CSV files linked from ``(page_id, url, body)`` pages, and return one report row per new file.

    The landing folder is the only state: existing file names are never downloaded again, and failed
    downloads are retried on the next run because they are still missing.
    """
    links = exclude_names(
        filter_links(
            extract_links(repartition_if_small(pages.select("page_id", "url", "body")))
        )
    )
    new_downloads = get_new_downloads(
        links, list_files(pages.sparkSession, landing_folder)
    )
    return portal.download_files(new_downloads, landing_folder)


def fetch_and_download(
    index_pages: DataFrame, portal: HttpPortal, landing_folder: str
) -> DataFrame:
    """Fetch each ``(page_id, url)`` in ``index_pages`` from a live portal, then download the new linked files.

    The report has one row per request, with ``kind`` set to 'page' or 'file'.
    """
    pages = portal.fetch_pages(
        index_pages.groupBy("url").agg(F.max("page_id").alias("page_id"))
    )
    page_report = pages.select(
        lit("page").alias("kind"),
        lit(None).cast("string").alias("file_name"),
        "url",
        when(col("error").isNull(), "downloaded").otherwise("failed").alias("outcome"),
        octet_length("body").cast("bigint").alias("size_bytes"),
        sha2("body", 256).alias("sha256"),
        "error",
    )
    return page_report.unionByName(
        download_new_files(pages, portal, landing_folder).withColumn(
            "kind", lit("file")
        )
    )
