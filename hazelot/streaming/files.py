"""Incrementally ingest files from a landing folder, loading each exactly once.

Spark's file source skips empty files and names that start with '_' or '.'. Each trigger therefore first
appends files with no report yet to an arrivals log, and the stream reads the new entries in that log.
Each file name is reported once, so a modified file with a known name is ignored, and a failed file must be
resubmitted under a new name. The logs of processed names stay at a few files regardless of the trigger count.
"""

import threading
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from hazelot.operators.file_checks import filter_passed_files
from hazelot.operators.latest import latest_per_entity
from hazelot.operators.manifests import filter_by_suffix, exclude_files
from hazelot.operators.tuning import apply_join_hint
from hazelot.plans.air_files import clean_air_files
from hazelot.plans.car_files import clean_car_files
from hazelot.schemas import to_ddl
from hazelot.session import materialize, new_scratch_folder
from hazelot.sources.filesystem import Storage, qualify_path
from hazelot.sources.landing import LISTING_SCHEMA, list_files
from hazelot.sources.tables import FileTable
from hazelot.streaming.control import read_parquet_stream, start

# Takes a file listing and returns the rows from valid files and a status report for all files.
CleanFn = Callable[[DataFrame], tuple[DataFrame, DataFrame]]
# Runs one trigger, given the landing folder, target table, reports table and checkpoint.
IngestFn = Callable[[str, FileTable, FileTable, str], None]


def ingest_new_files(
    landing_folder: str,
    table: FileTable,
    reports: FileTable,
    checkpoint: str,
    clean_fn: CleanFn,
) -> None:
    """Ingest the CSV files that have landed since the last trigger, blocking until done.

    Rows are appended to ``table``, then each file's status to ``reports``. Both writes skip files that their
    table has already loaded, so replaying a batch after an interruption is idempotent.
    """
    spark = table.spark
    arrivals_path = f"{checkpoint}/arrivals"
    _record_new_files(landing_folder, reports, qualify_path(spark, arrivals_path))

    def process_batch(files: DataFrame, batch_id: int) -> None:
        pending_files = materialize(
            latest_per_entity(reports.unloaded(files), ["file_name"], ["modified_at"])
        )
        if not pending_files.isEmpty():
            rows, report = clean_fn(pending_files)
            already_loaded = materialize(
                pending_files.select("file_name").join(
                    table.loaded_files(), "file_name", "semi"
                )
            )
            table.append(
                rows.join(apply_join_hint(already_loaded), "file_name", "anti"),
                exclude_files(filter_passed_files(report), already_loaded),
            )
            reports.append(report, report)

    stream = read_parquet_stream(spark, arrivals_path, to_ddl(LISTING_SCHEMA))
    start(
        stream.writeStream.foreachBatch(process_batch), f"{checkpoint}/stream"
    ).awaitTermination()


def ingest_air_files(
    landing_folder: str, readings: FileTable, reports: FileTable, checkpoint: str
) -> None:
    """Run one trigger that cleans new air-quality files and loads them into the readings table."""
    ingest_new_files(landing_folder, readings, reports, checkpoint, clean_air_files)


def ingest_car_files(
    landing_folder: str,
    cars: FileTable,
    reports: FileTable,
    checkpoint: str,
    now: datetime | None = None,
) -> None:
    """Run one trigger that transforms new car files, timestamping rows with ``now`` or the current time."""
    ingest_new_files(
        landing_folder, cars, reports, checkpoint, partial(clean_car_files, now=now)
    )


def run_polling_loop(
    trigger: Callable[[], None],
    interval_seconds: float,
    stop_event: threading.Event | None = None,
) -> None:
    """Call ``trigger`` repeatedly, waiting ``interval_seconds`` between calls, until ``stop_event`` is set."""
    stop_event = stop_event or threading.Event()
    trigger()
    while not stop_event.wait(interval_seconds):
        trigger()


def _record_new_files(
    landing_folder: str, reports: FileTable, arrivals_path: str
) -> None:
    spark, storage = reports.spark, Storage()
    # Delete the listing after each trigger so that a long-running job does not accumulate scratch files.
    listing_folder = qualify_path(spark, new_scratch_folder(spark, "trigger"))
    try:
        new_files = reports.unloaded(
            filter_by_suffix(list_files(spark, landing_folder, keep_in=listing_folder))
        )
        if not (storage.exists(arrivals_path) and new_files.isEmpty()):
            new_files.hint("rebalance").write.mode("append").parquet(arrivals_path)
    finally:
        storage.discard(listing_folder)
