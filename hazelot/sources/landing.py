"""List and write files in landing folders.

Jobs accept a set of files in one of two forms, both with one row per file and a ``file_name`` column:
a *listing* has the ``path`` and ``size_bytes`` of files in a folder, and an *archive* is a table
that stores each file's bytes in ``content``.
"""

import hashlib
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length, sha2

from hazelot.schemas import to_arrow_schema, to_ddl
from hazelot.session import materialize, session_settings, get_shared_folder
from hazelot.sources.filesystem import (
    Storage,
    is_valid_file_name_str,
    child_uri,
    qualify_path,
)

BYTES_PER_TASK = 128 * 2**20
LISTING_SCHEMA = {
    "file_name": "string",
    "path": "string",
    "size_bytes": "bigint",
    "modified_at": "timestamp",
}
INVALID_FILE_NAME_ERROR = "not a usable file name"

_OPEN_COST_BYTES = 2**16
_BATCH_ROWS = 10_000

# Python workers hold several copies of a batch and retain that memory, so send files and lines in small batches.
SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**20)}


def list_files(
    spark: SparkSession, folder: str, keep_in: str | None = None
) -> DataFrame:
    """List the files directly in ``folder``, including empty and hidden ones. A missing folder is treated as empty.

    A task streams the listing to a table in ``keep_in`` (default: the shared folder). It is computed once, so
    every step of a job sees the same snapshot, and nothing is collected to the driver.
    """
    folder = qualify_path(spark, folder)
    if not Storage().exists(folder):
        return empty_listing(spark)
    return materialize_listing(
        list_folder_entries(spark, folder).filter("size_bytes IS NOT NULL"), keep_in
    )


def list_folder_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return a lazily evaluated listing of ``folder``. Subfolders are included with a null size."""

    def list_entries(storage: Storage, _: dict) -> Iterator[tuple]:
        for info in storage.entries(folder):
            yield info.base_name, f"{folder}/{info.base_name}", (
                info.size if info.is_file else None
            ), info.mtime

    return with_storage(spark.range(1, numPartitions=1), list_entries, LISTING_SCHEMA)


def materialize_listing(listing: DataFrame, keep_in: str | None = None) -> DataFrame:
    """Materialize a listing as Parquet so the planner has an accurate size for broadcast decisions."""
    spark = listing.sparkSession
    path = f"{keep_in or get_shared_folder(spark)}/listing-{uuid.uuid4().hex}"
    listing.write.parquet(path)
    return spark.read.schema(listing.schema).parquet(path)


def empty_listing(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the listing schema."""
    return spark.createDataFrame(to_arrow_schema(LISTING_SCHEMA).empty_table()).limit(0)


def with_storage(
    df: DataFrame,
    action: Callable[[Storage, dict], Iterable[tuple]],
    columns: Mapping[str, str],
) -> DataFrame:
    """Call ``action(storage, row)`` for each row of ``df`` on the executors and return the rows it yields."""
    schema = to_arrow_schema(columns)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        storage = Storage()
        results = (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in action(storage, row)
        )
        while batch_rows := list(islice(results, _BATCH_ROWS)):
            yield pa.record_batch(list(zip(*batch_rows)), schema=schema)

    return df.mapInArrow(process_partition, to_ddl(columns))


def list_archive(archive: DataFrame) -> DataFrame:
    """Return the files of an archive with ``size_bytes`` in place of ``content``."""
    return archive.withColumn(
        "size_bytes", octet_length("content").cast("bigint")
    ).drop("content")


def compute_checksums(files: DataFrame) -> DataFrame:
    """Return the ``file_name`` and ``sha256`` of each file in a listing or an archive."""
    if "content" in files.columns:
        return files.select("file_name", sha2("content", 256).alias("sha256"))

    def hash_file(storage: Storage, row: dict) -> Iterator[tuple]:
        with storage.open(row["path"]) as file:
            yield row["file_name"], hashlib.file_digest(file, "sha256").hexdigest()

    paths = files.select("file_name", "path").repartition(
        files.sparkSession.sparkContext.defaultParallelism
    )
    return with_storage(paths, hash_file, {"file_name": "string", "sha256": "string"})


def get_read_task_count(spark: SparkSession, files: int, size_bytes: int) -> int:
    """Return the number of tasks for reading ``files`` files totaling ``size_bytes``.

    The count is a multiple of the core count, capped at ``files``, so cores do not sit idle during the last wave.
    """
    cores = spark.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(
        (size_bytes + files * _OPEN_COST_BYTES) / (cores * BYTES_PER_TASK)
    )
    return max(1, min(files, cores * tasks_per_core))


def restore_folder(archive: DataFrame, folder: str) -> DataFrame:
    """Write the files of an archive to ``folder`` without overwriting existing files.

    Returns the ``file_name`` and ``error`` of files with invalid names; the remaining files are still written.
    """
    folder = qualify_path(archive.sparkSession, folder)
    with Storage().draft_folder(folder) as staging_folder:

        def save_file(storage: Storage, row: dict) -> Iterator[tuple]:
            if is_valid_file_name_str(row["file_name"]):
                write_file_atomically(
                    storage,
                    child_uri(folder, row["file_name"]),
                    staging_folder,
                    [row["content"]],
                )
            else:
                yield row["file_name"], INVALID_FILE_NAME_ERROR

        errors = with_storage(
            archive.select("file_name", "content"),
            save_file,
            {"file_name": "string", "error": "string"},
        )
        with session_settings(archive.sparkSession, SMALL_BATCH_SETTINGS):
            return materialize(errors)


def write_file_atomically(
    storage: Storage, uri: str, drafts: str, chunks: Iterable[bytes]
) -> tuple[int, str]:
    """Write ``chunks`` to a single file atomically and return their total size and SHA-256."""
    size, digest = 0, hashlib.sha256()
    with storage.create(uri, drafts) as stream:
        for chunk in chunks:
            size += stream.write(chunk)
            digest.update(chunk)
    return size, digest.hexdigest()
