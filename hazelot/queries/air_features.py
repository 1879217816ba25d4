"""Queries that load the readings and materialize and serve station features."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from hazelot.plans import air_load, air_readings, run_history
from hazelot.plans.air_load import STATION_FEATURES
from hazelot.plans.feature_store import FeatureStore
from hazelot.plans.workspace import Workspace
from hazelot.queries.air_files import FEATURES_END
from hazelot.queries.air_readings import (
    CATEGORY_SQL,
    DATED_READINGS_SQL,
    FEATURE_ROWS_SQL,
)
from hazelot.queries.dataset import read_table
from hazelot.schemas import READINGS_SCHEMA
from hazelot.sources.landing import materialize_listing
from hazelot.sources.outputs import staged_folder

# End times of the run that produced stored_features and of the next incremental run.
STORED_FEATURES_END = datetime(2024, 1, 15, tzinfo=UTC)
INCREMENT_END = datetime(2024, 2, 15, tzinfo=UTC)

SECOND_BATCH_START = datetime(2024, 2, 1, tzinfo=UTC)
APPEND_END_TIMES = (STORED_FEATURES_END, SECOND_BATCH_START, INCREMENT_END)

_LATEST_FIRST_SQL = "ORDER BY event_ts DESC, arrived_at DESC, reading_id DESC"
_MEASURES_SQL = "pm25_color_id, pm25_aqi, pm25_value"
_EMPTY_AS_NULL_SQL = ", ".join(
    f"nullif({name}, '') AS {name}"
    for name in READINGS_SCHEMA
    if READINGS_SCHEMA[name] == "string"
)

STAGED_AND_LOADED_SQL = (
    f"SELECT DISTINCT * REPLACE ({_EMPTY_AS_NULL_SQL}) FROM ({DATED_READINGS_SQL})"
)


def staged_and_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the cleaned readings as CSV, load them twice and return the table. Empty strings become null."""
    workspace = Workspace.scratch(spark)
    table = workspace.file_table("readings", READINGS_SCHEMA)
    staging = staged_folder(spark, workspace.staging)
    air_load.stage_readings(read_table(spark, data_dir, "pm25_readings"), staging)
    air_load.load_staged_readings(staging, table, empty_as_null=True)
    air_load.load_staged_readings(workspace.staging, table, empty_as_null=True)
    return table.read().drop("file_name")


COMPACTED_DAYS_SQL = f"""
SELECT date, count(*) AS readings, count(DISTINCT station_id) AS stations,
       count(DISTINCT source_file) AS source_files, max(pm25_aqi) AS max_aqi
FROM ({STAGED_AND_LOADED_SQL}) GROUP BY date
"""


def compacted_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append readings in four batches, compact the table, rerun the load on all files and summarize by date."""
    workspace = Workspace.scratch(spark)
    readings = read_table(spark, data_dir, "pm25_readings")
    table = workspace.file_table("readings", READINGS_SCHEMA)
    staging = staged_folder(spark, workspace.staging)
    air_load.stage_readings(readings, staging)
    first_arrivals = readings.groupBy(col("source_file").alias("file_name")).agg(
        F.min("arrived_at").alias("first")
    )
    staged_files = materialize_listing(
        air_load.staged_files(spark, staging).join(first_arrivals, "file_name")
    )
    for batch in (
        *(staged_files.filter(col("first") < end) for end in APPEND_END_TIMES),
        staged_files,
    ):
        air_load.append_readings(batch, table, empty_as_null=True)
    file_stats = air_load.compact_readings(table)
    air_load.append_readings(staged_files, table, empty_as_null=True)
    daily_stats = (
        table.read()
        .groupBy("date")
        .agg(
            count("*").alias("readings"),
            count_distinct("station_id").alias("stations"),
            count_distinct("source_file").alias("source_files"),
            F.max("pm25_aqi").alias("max_aqi"),
        )
    )
    return daily_stats.join(file_stats, "date")


LOADED_FEATURES_SQL = f"""
SELECT station_id, event_ts, {_MEASURES_SQL}, pm25_category FROM ({FEATURE_ROWS_SQL})
WHERE event_ts <= TIMESTAMPTZ '{FEATURES_END}'
QUALIFY row_number() OVER (PARTITION BY station_id {_LATEST_FIRST_SQL}) = 1
"""


def loaded_features(
    spark: SparkSession, data_dir: str, end: datetime = FEATURES_END
) -> DataFrame:
    """Stage and load the readings, then materialize and return the station features up to ``end``."""
    workspace = Workspace.scratch(spark)
    readings = read_table(spark, data_dir, "pm25_readings")
    table = workspace.file_table("readings", READINGS_SCHEMA)
    air_load.load_features(readings, workspace.staging, table, workspace.features, end)
    return workspace.features.read(STATION_FEATURES.name)


FEATURE_VIEW_SQL = f"""
SELECT DISTINCT reading_id, station_id, arrived_at, event_ts, {_MEASURES_SQL}, pm25_category FROM ({FEATURE_ROWS_SQL})
"""


def feature_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station, event time and four pollution features of each reading."""
    return air_readings.build_feature_view(read_table(spark, data_dir, "pm25_readings"))


def create_seeded_feature_store(spark: SparkSession, data_dir: str) -> FeatureStore:
    """Create a feature store seeded with the dataset's ``stored_features`` snapshot."""
    store = Workspace.scratch(spark).features
    store.register(STATION_FEATURES)
    snapshot = air_readings.add_pm25_category(
        read_table(spark, data_dir, "stored_features")
    )
    store.import_snapshot(STATION_FEATURES.name, snapshot, STORED_FEATURES_END)
    return store


MATERIALIZED_INCREMENT_SQL = f"""
WITH candidates AS (
    SELECT station_id, event_ts, {_MEASURES_SQL} FROM ({FEATURE_ROWS_SQL})
    WHERE event_ts BETWEEN TIMESTAMPTZ '{STORED_FEATURES_END}' AND TIMESTAMPTZ '{INCREMENT_END}'
    QUALIFY row_number() OVER (PARTITION BY station_id {_LATEST_FIRST_SQL}) = 1),
changed AS (
    SELECT candidates.*, CASE WHEN stored.station_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM candidates LEFT JOIN stored_features stored ON candidates.station_id = stored.station_id
    WHERE stored.station_id IS NULL OR candidates.event_ts >= stored.event_ts)
SELECT station_id, event_ts, {_MEASURES_SQL}, {CATEGORY_SQL} AS pm25_category, action
FROM (SELECT * FROM changed
      UNION ALL
      SELECT station_id, event_ts, {_MEASURES_SQL}, 'kept' FROM stored_features ANTI JOIN changed USING (station_id))
"""


def materialized_increment(
    spark: SparkSession, data_dir: str, end: datetime = INCREMENT_END
) -> DataFrame:
    """Incrementally materialize features up to ``end`` and return them with each station's merge action."""
    store = create_seeded_feature_store(spark, data_dir)
    feature_rows = air_readings.build_feature_rows(
        read_table(spark, data_dir, "pm25_readings")
    )
    store.materialize_incremental(STATION_FEATURES.name, feature_rows, end)
    return store.read(STATION_FEATURES.name, "action")


REPLAYED_RUNS_SQL = f"""
WITH runs AS (
    SELECT *, row_number() OVER in_order AS turn, lag(end_ts) OVER in_order AS start_ts
    FROM materialize_runs WINDOW in_order AS (ORDER BY end_ts, run_id)),
stored AS (
    SELECT turn, station_id, reading_id, event_ts, pm25_value
    FROM runs JOIN ({FEATURE_ROWS_SQL}) ON event_ts BETWEEN coalesce(start_ts, '-infinity') AND end_ts
    WHERE arrived_at <= end_ts
    QUALIFY row_number() OVER (PARTITION BY turn, station_id {_LATEST_FIRST_SQL}) = 1)
SELECT run_id, station_id, reading_id, event_ts, pm25_value FROM runs JOIN stored ON stored.turn <= runs.turn
QUALIFY row_number() OVER (PARTITION BY run_id, station_id ORDER BY stored.turn DESC) = 1
"""


def replayed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the feature store state after each past run, using only the data that had arrived by then."""
    runs = read_table(spark, data_dir, "materialize_runs")
    return run_history.replay_runs(read_table(spark, data_dir, "pm25_readings"), runs)


LATE_READINGS_SQL = f"""
WITH due AS (
    SELECT run_id, station_id, arrived_at > end_ts AS late,
           (epoch_us(arrived_at) - epoch_us(event_ts)) // 1000000 AS delay
    FROM (SELECT DISTINCT * FROM ({FEATURE_ROWS_SQL}))
    ASOF JOIN (SELECT end_ts, min(run_id) AS run_id FROM materialize_runs GROUP BY end_ts) ON event_ts <= end_ts)
SELECT run_id, end_ts, count(late) AS rows_due, count(*) FILTER (late) AS rows_late,
       count(DISTINCT station_id) FILTER (late) AS stations_late, max(delay) FILTER (late) AS max_delay_seconds
FROM materialize_runs LEFT JOIN due USING (run_id) GROUP BY run_id, end_ts
"""


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each past run's late-arriving readings and the lookback needed to include them."""
    runs = read_table(spark, data_dir, "materialize_runs")
    return run_history.summarize_late_readings(
        read_table(spark, data_dir, "pm25_readings"), runs
    )


FEATURES_AS_OF_SQL = f"""
SELECT request_id, requests.station_id, request_ts, event_ts, {_MEASURES_SQL}, pm25_category
FROM (SELECT DISTINCT * FROM feature_requests) requests
ASOF LEFT JOIN (SELECT * FROM ({FEATURE_ROWS_SQL})
                QUALIFY row_number() OVER (PARTITION BY station_id, event_ts {_LATEST_FIRST_SQL}) = 1) history
  ON requests.station_id = history.station_id AND request_ts >= event_ts
"""


def features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to its station's features as of the request time (a point-in-time join)."""
    requests = read_table(spark, data_dir, "feature_requests")
    return air_readings.get_features_as_of(
        requests, read_table(spark, data_dir, "pm25_readings")
    )


UPSERTED_READINGS_SQL = f"""
SELECT station_id, event_ts, reading_id, arrived_at, {_MEASURES_SQL},
       CASE WHEN min(arrived_at) OVER slot >= TIMESTAMPTZ '{SECOND_BATCH_START}' THEN 'inserted'
            WHEN max(arrived_at) OVER slot >= TIMESTAMPTZ '{SECOND_BATCH_START}' THEN 'updated'
            ELSE 'kept' END AS action
FROM ({FEATURE_ROWS_SQL})
WINDOW slot AS (PARTITION BY station_id, event_ts)
QUALIFY row_number() OVER (PARTITION BY station_id, event_ts {_LATEST_FIRST_SQL}) = 1
"""


def upserted_readings(
    spark: SparkSession, data_dir: str, cutoff: datetime = SECOND_BATCH_START
) -> DataFrame:
    """Upsert the readings that arrived before ``cutoff``, then the rest, and return the current readings table."""
    readings = read_table(spark, data_dir, "pm25_readings")
    is_before_cutoff = col("arrived_at") < cutoff
    table = air_load.current_readings_table(
        spark, Workspace.scratch(spark).table("current_readings").path
    )
    air_load.upsert_readings(readings.filter(is_before_cutoff), table)
    air_load.upsert_readings(readings.filter(~is_before_cutoff), table)
    return table.read()
