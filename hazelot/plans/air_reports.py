"""Reports on raw hourly readings: stations, pollution levels and data quality.

Every report aggregates before its first shuffle, so skewed stations, areas and files
are reduced on the map side.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from hazelot.functions.air_quality import is_measured_very_high
from hazelot.functions.dates import (
    HOUR,
    MINUTE,
    is_clock_time,
    is_valid_date,
    period_number,
)
from hazelot.functions.numbers import finite_or_null
from hazelot.operators.columns import add_date_parts
from hazelot.operators.latest import (
    filter_latest_candidates,
    latest_per_entity,
    compute_time_ranges,
)
from hazelot.operators.ranking import approximate_quantiles
from hazelot.operators.series import find_gaps, find_consecutive_periods
from hazelot.plans.air_readings import (
    REVISION_ORDER,
    clean_readings,
    deduplicate_readings,
    build_feature_rows,
    add_pm25_category,
)

STATION_DETAILS = (
    "name_th",
    "name_en",
    "area_th",
    "area_en",
    "station_type",
    "lat",
    "long",
)
VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p98": 0.98}

# HyperLogLog sketches with 2**14 buckets estimate distinct counts with a standard error of about 0.8%.
SKETCH_BITS = 14


def station_directory(readings: DataFrame) -> DataFrame:
    """Return each station's latest metadata, first and last event times, and deduplicated reading count."""
    feature_rows = build_feature_rows(readings)
    order_by = ["event_ts", *REVISION_ORDER]
    time_ranges = compute_time_ranges(feature_rows, ["station_id"], "event_ts")
    candidates = filter_latest_candidates(
        feature_rows, time_ranges, ["station_id"], "event_ts"
    )
    latest = latest_per_entity(
        candidates.select("station_id", *order_by, *STATION_DETAILS),
        ["station_id"],
        order_by,
    )
    counts = (
        deduplicate_readings(feature_rows, "station_id")
        .groupBy("station_id")
        .agg(count("*").alias("readings"))
    )
    stations = latest.join(counts.hint("merge"), "station_id").join(
        time_ranges.hint("merge"), "station_id"
    )
    return stations.select(
        "station_id", *STATION_DETAILS, "first_seen", "last_seen", "readings"
    )


def daily_station_summary(readings: DataFrame) -> DataFrame:
    """Compute counts, mean and maximums per station and day. Negative values mean the sensor was off."""
    rows = _add_valid_measurement(
        deduplicate_readings(
            clean_readings(readings), "station_id", "date", "pm25_value", "pm25_aqi"
        )
    )
    return rows.groupBy("station_id", "date").agg(
        count("*").alias("readings"),
        count("measured").alias("measured"),
        avg("measured").alias("mean_value"),
        F.max("measured").alias("max_value"),
        F.max(when(col("pm25_aqi") >= 0, col("pm25_aqi"))).alias("max_aqi"),
    )


def monthly_category_share(readings: DataFrame) -> DataFrame:
    """Compute each pollution category's share of readings per area and month."""
    rows = add_pm25_category(
        add_date_parts(
            deduplicate_readings(
                clean_readings(readings), "area_en", "date", "pm25_color_id"
            )
        )
    )
    counts = rows.groupBy("area_en", "year", "month", "pm25_category").agg(
        count("*").alias("readings"),
        count_if(col("pm25_color_id").isNull()).alias("without_color"),
    )
    monthly_total = F.sum("readings").over(
        Window.partitionBy("area_en", "year", "month")
    )
    return counts.withColumn("share", col("readings") / monthly_total)


def worst_stations(readings: DataFrame, top: int = 10) -> DataFrame:
    """Return each month's ``top`` stations, ranked by distinct hours in the highest pollution category."""
    rows = _filter_very_high(readings).withColumn(
        "hour", pmod(period_number(col("event_ts"), HOUR), lit(24))
    )
    # Encode hours as a bitmask so each station-day is shuffled as a single row.
    daily_masks = rows.groupBy("station_id", "date").agg(
        bit_or(expr("shiftleft(1, int(hour))")).alias("hours")
    )
    by_month = add_date_parts(daily_masks).groupBy("year", "month", "station_id")
    monthly_hours = by_month.agg(F.sum(bit_count("hours")).alias("very_high_hours"))
    rank_window = Window.partitionBy("year", "month").orderBy(
        desc("very_high_hours"), "station_id"
    )
    ranked = monthly_hours.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= top
    )
    return ranked.select(
        "year", "month", col("rank").cast("bigint"), "station_id", "very_high_hours"
    )


def station_gaps(readings: DataFrame, threshold_minutes: int = 60) -> DataFrame:
    """Find gaps longer than ``threshold_minutes`` between a station's consecutive readings."""
    gaps = find_gaps(
        build_feature_rows(readings),
        ["station_id"],
        "event_ts",
        threshold_minutes * MINUTE,
    )
    gap_minutes = period_number(col("first_after"), MINUTE) - period_number(
        col("last_before"), MINUTE
    )
    return gaps.withColumn("gap_minutes", gap_minutes)


def very_high_episodes(readings: DataFrame) -> DataFrame:
    """Find each station's episodes of consecutive hours in the highest category, with their peak values."""
    episodes = find_consecutive_periods(
        _filter_very_high(readings),
        ["station_id"],
        "event_ts",
        HOUR,
        finite_or_null(col("pm25_value")),
    )
    renames = {
        "first": "first_hour",
        "last": "last_hour",
        "length": "hours",
        "peak": "peak_value",
    }
    return episodes.withColumnsRenamed(renames)


def quality_profile(readings: DataFrame) -> DataFrame:
    """Count total rows, distinct readings and distinct readings failing each quality check, per source file."""
    error_flags = {
        "bad_date": ~is_valid_date(col("date")).eqNullSafe(True),
        "bad_time": ~is_clock_time(col("time")),
        "no_station": col("station_id").isNull(),
        "no_color": col("pm25_color_id").isNull(),
        "bad_value": col("measured").isNull(),
    }
    reading_counts = (
        _add_valid_measurement(readings)
        .withColumns(error_flags)
        .groupBy("source_file", "reading_id", *error_flags)
        .count()
    )
    return reading_counts.groupBy("source_file").agg(
        F.sum("count").alias("rows_total"),
        count("*").alias("readings"),
        *(count_if(flag).alias(flag) for flag in error_flags),
    )


def value_quantiles(readings: DataFrame) -> DataFrame:
    """Compute the approximate median and upper percentiles of PM2.5 per station and month."""
    rows = _add_valid_measurement(clean_readings(readings)).dropna(
        subset=["station_id", "measured"]
    )
    return approximate_quantiles(
        rows, ["station_id", "year", "month"], "pm25_value", VALUE_QUANTILES, "measured"
    )


def daily_coverage(readings: DataFrame) -> DataFrame:
    """Return each day's exact feature row count and approximate distinct stations and station-time pairs."""
    distinct_keys = {
        "stations": ["station_id"],
        "station_times": ["station_id", "event_ts"],
    }
    estimates = (
        hll_sketch_estimate(hll_sketch_agg(xxhash64(*columns), SKETCH_BITS)).alias(name)
        for name, columns in distinct_keys.items()
    )
    return (
        build_feature_rows(readings)
        .groupBy("date")
        .agg(count("*").alias("rows_total"), *estimates)
    )


def _add_valid_measurement(readings: DataFrame) -> DataFrame:
    value = col("pm25_value")
    return readings.withColumn("measured", when(value >= 0, finite_or_null(value)))


def _filter_very_high(readings: DataFrame) -> DataFrame:
    return build_feature_rows(
        readings.filter(is_measured_very_high(col("pm25_color_id")))
    )
