"""Replay past materialization runs and report on late-arriving readings.

Each run covers the event times since the previous run's end time. Assigning each reading to its run's
window lets all runs be computed in a single pass over the readings instead of one job per run.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    sequence,
    unix_seconds,
    when,
)

from hazelot.functions.dates import DAY, FIRST_DAY, LAST_DAY, MINUTE, period_number
from hazelot.operators.latest import latest_per_entity
from hazelot.operators.ranking import add_row_index
from hazelot.operators.tuning import apply_join_hint
from hazelot.plans.air_readings import (
    REVISION_ORDER,
    deduplicate_readings,
    build_feature_rows,
)
from hazelot.session import materialize

_EARLIEST_SECOND = (FIRST_DAY - date(1970, 1, 1)).days * DAY
_LATEST_SECOND = (LAST_DAY - date(1970, 1, 1)).days * DAY + DAY
_WINDOW_ROW_BYTES = 128


class RunWindows:
    """Numbered event-time windows, one per distinct end time in the ``(run_id, end_ts)`` runs."""

    def __init__(self, runs: DataFrame) -> None:
        end_seconds = _clamp_epoch_seconds(col("end_ts"))
        run_count, min_end, max_end = runs.agg(
            count("*"), F.min(end_seconds), F.max(end_seconds)
        ).first()
        min_end, max_end = min_end or 0, max_end or 0
        # The range join uses time buckets as its join key. Buckets about one window long limit candidates per row.
        self._bucket_seconds = max(
            MINUTE, min(DAY, (max_end - min_end) // max(run_count, 1))
        )
        self._first_bucket = min_end // self._bucket_seconds
        self.most_bytes = (
            2 * run_count + (max_end - min_end) // self._bucket_seconds
        ) * _WINDOW_ROW_BYTES

        end_times = runs.groupBy("end_ts").agg(F.min("run_id").alias("first_run"))
        indexed_ends = add_row_index(end_times, [], ["end_ts"], "window_no", run_count)
        start_times = indexed_ends.select(
            (col("window_no") + 1).alias("window_no"), col("end_ts").alias("start_ts")
        )
        self.windows = materialize(indexed_ends.join(start_times, "window_no", "left"))

    def place(self, rows: DataFrame) -> DataFrame:
        """Join each row to the windows containing its ``event_ts``. Bounds are inclusive, so up to two match."""
        start = coalesce("start_ts", "end_ts")
        end = col("end_ts")
        buckets = sequence(
            *(
                floor(_clamp_epoch_seconds(bound) / self._bucket_seconds)
                for bound in (start, end)
            )
        )
        bucketed_windows = apply_join_hint(
            self.windows.withColumn("bucket", explode(buckets)), self.most_bytes
        )
        event_ts = col("event_ts")
        bucket = greatest(
            period_number(event_ts, self._bucket_seconds), lit(self._first_bucket)
        )
        candidates = rows.withColumn("bucket", bucket).join(bucketed_windows, "bucket")
        return candidates.filter(
            event_ts.between(coalesce("start_ts", event_ts), end)
        ).drop("bucket")


def replay_runs(readings: DataFrame, runs: DataFrame) -> DataFrame:
    """Reconstruct the snapshot after each run, starting from an empty store: one row per run and stored station."""
    run_windows = RunWindows(runs)
    snapshot_columns = ["station_id", "reading_id", "event_ts", "pm25_value"]
    windowed = run_windows.place(
        build_feature_rows(readings).select(*snapshot_columns, "arrived_at")
    )
    on_time = windowed.filter(col("arrived_at") <= col("end_ts")).select(
        "window_no", *snapshot_columns, "arrived_at"
    )
    latest = latest_per_entity(
        on_time, ["station_id", "window_no"], ["event_ts", *REVISION_ORDER]
    )

    # Forward-fill each row until its station's next update, or through the last window if there is none.
    next_update_window = lead("window_no").over(
        Window.partitionBy("station_id").orderBy("window_no")
    )
    latest = latest.withColumn(
        "until",
        coalesce(next_update_window, run_windows.windows.select(count("*")).scalar()),
    )
    forward_filled = latest.withColumn(
        "window_no", explode(sequence("window_no", col("until") - 1))
    )
    run_to_window = runs.join(run_windows.windows, "end_ts").select(
        "run_id", "window_no"
    )
    return forward_filled.join(
        apply_join_hint(run_to_window, run_windows.most_bytes), "window_no"
    ).select("run_id", *snapshot_columns)


def summarize_late_readings(readings: DataFrame, runs: DataFrame) -> DataFrame:
    """Report each run's expected and late reading counts, and the lookback needed to capture all late readings."""
    rows = deduplicate_readings(
        build_feature_rows(readings), "station_id", "event_ts", "arrived_at"
    )
    expected_rows = (
        RunWindows(runs)
        .place(rows)
        .filter(~col("event_ts").eqNullSafe(col("start_ts")))
    )
    is_late = col("arrived_at") > col("end_ts")
    delay_seconds = unix_seconds("arrived_at") - unix_seconds("event_ts")
    late_station = when(is_late, col("station_id")).alias("station")
    by_station = expected_rows.groupBy(
        col("first_run").alias("run_id"), late_station
    ).agg(
        count("*").alias("due"),
        count_if(is_late).alias("late"),
        F.max(when(is_late, delay_seconds)).alias("delay"),
    )
    by_run = by_station.groupBy("run_id").agg(
        F.sum("due").alias("rows_due"),
        F.sum("late").alias("rows_late"),
        count("station").alias("stations_late"),
        F.max("delay").alias("max_delay_seconds"),
    )
    report = runs.select("run_id", "end_ts").join(by_run, "run_id", "left")
    return report.fillna(0, ["rows_due", "rows_late", "stations_late"])


def _clamp_epoch_seconds(timestamp: Column) -> Column:
    """Convert ``timestamp`` to epoch seconds, clamped to the valid event time range."""
    return greatest(
        least(unix_seconds(timestamp), lit(_LATEST_SECOND)), lit(_EARLIEST_SECOND)
    )
