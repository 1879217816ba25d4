"""Tests for streaming jobs across micro-batches, including replay of the last batch after a restart."""

import threading
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import coalesce, lit

from hazelot.models.features import INDEXED_FEATURE_CONFIG
from hazelot.models.forest import PRICE, ForestSettings
from hazelot.operators.file_checks import REPORT_COLUMNS
from hazelot.plans.car_models import train_and_save
from hazelot.queries.air_features import create_seeded_feature_store
from hazelot.queries.air_readings import DATED_READINGS_SQL, FEATURE_ROWS_SQL
from hazelot.queries.dataset import read_table
from hazelot.schemas import TRANSFORMED_CAR_FILE_SCHEMA
from hazelot.sources import tables
from hazelot.streaming import files, readings, serving
from hazelot.streaming.control import read_parquet_stream
from tests import brute_force
from tests.support import (
    assert_same_rows,
    simulate_crash,
    write_files,
    rows,
    run_sql,
    collect_sorted_rows,
)


def run_stream_with_replay(job, workspace, data_dir, table_name):
    """Stream a table as three files in reverse order, deleting the second batch's commit to force a replay."""
    input_dir = Path(workspace.root, "inbox")
    checkpoint = Path(workspace.root, "checkpoint")
    data = pq.read_table(f"{data_dir}/{table_name}.parquet")
    schema = read_table(workspace.spark, data_dir, table_name).schema
    input_dir.mkdir()
    for chunk_ids in ([2, 1], [0]):
        for chunk_id in chunk_ids:
            pq.write_table(
                data[chunk_id * len(data) // 3 : (chunk_id + 1) * len(data) // 3],
                input_dir / f"{chunk_id}.parquet",
            )
        stream_df = read_parquet_stream(
            workspace.spark, str(input_dir), schema, files_per_batch=1
        )
        job(stream_df, checkpoint=str(checkpoint)).awaitTermination()
        if 1 in chunk_ids:
            for commit_file in (checkpoint / "commits").glob("*1*"):
                commit_file.unlink()
    assert (checkpoint / "commits" / "2").exists()


def test_readings_are_loaded_exactly_once(spark, workspace, awkward_dir):
    output_path = f"{workspace.root}/readings"
    run_stream_with_replay(
        partial(readings.load_deduplicated_readings, table_folder=output_path),
        workspace,
        awkward_dir,
        "pm25_readings",
    )
    assert_same_rows(
        spark.read.parquet(output_path),
        run_sql(awkward_dir, f"SELECT DISTINCT * FROM ({DATED_READINGS_SQL})"),
    )


def test_running_counts_include_late_readings_and_exclude_duplicates(
    workspace, awkward_dir
):
    counts = workspace.table("counts")
    run_stream_with_replay(
        partial(readings.count_daily_categories, counts=counts),
        workspace,
        awkward_dir,
        "pm25_readings",
    )
    aggregates = "count(DISTINCT reading_id) AS readings, max(pm25_value) FILTER (isfinite(pm25_value)) AS max_value"
    expected = run_sql(
        awkward_dir,
        f"SELECT date, pm25_category, {aggregates} FROM ({DATED_READINGS_SQL}) GROUP BY ALL",
    )
    assert_same_rows(counts.read(), expected)


def test_late_reading_does_not_overwrite_newer_reading(workspace, awkward_dir):
    job = partial(readings.update_station_features, store=workspace.features)
    run_stream_with_replay(job, workspace, awkward_dir, "pm25_readings")
    is_latest = "row_number() OVER (PARTITION BY station_id ORDER BY event_ts DESC, arrived_at DESC, reading_id DESC) = 1"
    columns = "station_id, pm25_value, reading_id"
    expected = run_sql(
        awkward_dir, f"SELECT {columns} FROM ({FEATURE_ROWS_SQL}) QUALIFY {is_latest}"
    )
    assert_same_rows(
        workspace.features.read("pm25_features", "reading_id").select(*expected[0]),
        expected,
    )


def test_requests_are_enriched_exactly_once(spark, workspace, awkward_dir):
    output_path = f"{workspace.root}/answers"
    store = create_seeded_feature_store(spark, awkward_dir)
    job = partial(
        serving.enrich_requests,
        store=store,
        view="pm25_features",
        table_folder=output_path,
    )
    run_stream_with_replay(job, workspace, awkward_dir, "feature_requests")
    expected = run_sql(
        awkward_dir,
        "SELECT * FROM feature_requests LEFT JOIN stored_features USING (station_id)",
    )
    assert_same_rows(spark.read.parquet(output_path).drop("pm25_category"), expected)


def test_streaming_car_scoring_matches_batch_scoring(spark, workspace, awkward_dir):
    output_path = f"{workspace.root}/predictions"
    model_path = workspace.model(PRICE)
    model = train_and_save(
        read_table(spark, awkward_dir, "car_listings"),
        model_path,
        PRICE,
        INDEXED_FEATURE_CONFIG,
        ForestSettings(3, 3),
    )
    job = partial(serving.score_cars, model_folder=model_path, table_folder=output_path)
    run_stream_with_replay(job, workspace, awkward_dir, "car_inquiries")
    expected_df = model.score(read_table(spark, awkward_dir, "car_inquiries")).select(
        "inquiry_id",
        "predicted_price",
        coalesce("rejection", lit("scored")).alias("status"),
    )
    assert_same_rows(
        spark.read.parquet(output_path).select(*expected_df.columns), rows(expected_df)
    )


def test_air_files_are_ingested_exactly_once_after_crash(
    workspace, awkward_dir, monkeypatch
):
    source_files = brute_force.read_archive_files(awkward_dir, "pm25_files", "")
    table = workspace.readings
    reports = workspace.file_table("reports", REPORT_COLUMNS)
    trigger = partial(
        files.ingest_air_files,
        workspace.landing,
        table,
        reports,
        f"{workspace.root}/checkpoint",
    )
    trigger()
    write_files(workspace.landing, dict(list(source_files.items())[::2]))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(table, "publish", simulate_crash)
        trigger()
    write_files(workspace.landing, source_files)
    trigger()
    write_files(workspace.landing, {"plain.csv": "date\n2020-01-01\n"})
    trigger()
    assert_same_rows(
        table.read(),
        brute_force.clean_air_rows(
            brute_force.read_archive_files(awkward_dir, "pm25_files")
        ),
    )
    assert_same_rows(reports.read(), brute_force.air_report(awkward_dir))


def test_polling_loop_ingests_each_batch_of_car_files(workspace, awkward_dir):
    source_files = list(
        brute_force.read_archive_files(awkward_dir, "car_files", "").items()
    )
    stop_event = threading.Event()
    table = workspace.file_table("rows", TRANSFORMED_CAR_FILE_SCHEMA)
    reports = workspace.file_table("reports", REPORT_COLUMNS)
    pending_batches = [source_files[:5], source_files[5:]]

    def write_and_ingest_batch():
        write_files(workspace.landing, dict(pending_batches.pop()))
        files.ingest_car_files(
            workspace.landing,
            table,
            reports,
            f"{workspace.root}/checkpoint",
            brute_force.FIXED_NOW,
        )
        if not pending_batches:
            stop_event.set()

    files.run_polling_loop(write_and_ingest_batch, 0, stop_event)
    assert_same_rows(
        table.read(),
        brute_force.transformed_cars(
            brute_force.read_archive_files(awkward_dir, "car_files")
        ),
    )
    failures = collect_sorted_rows(
        reports.read().filter("status <> 'ok'"), "file_name", "status"
    )
    assert dict(failures) == {
        "bad price.csv": "not_a_number",
        "empty.csv": "unreadable",
        "twice.csv": "duplicate_column",
    }


def test_ledger_file_count_stays_bounded_across_triggers(workspace, monkeypatch):
    monkeypatch.setattr(tables, "MAX_LEDGERS", 2)
    table = workspace.readings
    reports = workspace.file_table("reports", REPORT_COLUMNS)
    for file_index in range(5):
        write_files(workspace.landing, {f"{file_index}.csv": "date\n2024-01-01\n"})
        files.ingest_air_files(
            workspace.landing, table, reports, f"{workspace.root}/checkpoint"
        )
        assert (
            max(
                len(file_table.loaded_files().inputFiles())
                for file_table in (table, reports)
            )
            <= 2
        )
    assert (
        table.read().count()
        == table.loaded_files().count()
        == reports.read().count()
        == 5
    )
