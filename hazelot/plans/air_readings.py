"""Clean parsed hourly readings and build station features from them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from hazelot.functions.air_quality import pm25_category
from hazelot.functions.dates import MINUTE, event_time, is_clock_time
from hazelot.operators.columns import (
    add_date_parts,
    derive_if_present,
    drop_invalid_dates,
)
from hazelot.operators.latest import join_as_of

MEASURES = ("pm25_color_id", "pm25_aqi", "pm25_value")

# Tie-breakers for readings with the same station and time: latest arrival, then highest id.
REVISION_ORDER = ("arrived_at", "reading_id")


def add_pm25_category(df: DataFrame) -> DataFrame:
    """Derive ``pm25_category`` from ``pm25_color_id`` if that column is present."""
    return derive_if_present(
        df, ["pm25_color_id"], "pm25_category", pm25_category(col("pm25_color_id"))
    )


def clean_readings(readings: DataFrame) -> DataFrame:
    """Drop readings without a valid date, and add date parts and the PM2.5 category."""
    return (
        readings.transform(drop_invalid_dates)
        .transform(add_date_parts)
        .transform(add_pm25_category)
    )


def to_station_events(cleaned: DataFrame) -> DataFrame:
    """Keep cleaned readings that have a station and a valid time of day, and add ``event_ts``."""
    valid_readings = cleaned.filter(
        col("station_id").isNotNull() & is_clock_time(col("time"))
    )
    return valid_readings.withColumn("event_ts", event_time(col("date"), col("time")))


def build_feature_rows(readings: DataFrame) -> DataFrame:
    """Clean raw readings and convert them with `to_station_events`."""
    return to_station_events(clean_readings(readings))


def deduplicate_readings(readings: DataFrame, *columns: str) -> DataFrame:
    """Select ``reading_id`` and ``columns``, deduplicating rows that were loaded more than once.

    Rows with the same id are exact duplicates, so only the required columns need to be shuffled.
    """
    return readings.select("reading_id", *columns).distinct()


def build_feature_view(readings: DataFrame) -> DataFrame:
    """Return one row per reading with its station, event time and the four pollution features."""
    return add_pm25_category(
        deduplicate_readings(
            build_feature_rows(readings),
            "station_id",
            "arrived_at",
            "event_ts",
            *MEASURES
        )
    )


def get_features_as_of(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Join each distinct request to its station's latest features at or before ``request_ts``."""
    history = build_feature_rows(readings).select(
        "station_id", "event_ts", *REVISION_ORDER, *MEASURES
    )
    order = ["event_ts", *REVISION_ORDER]
    joined = join_as_of(
        requests.distinct(),
        history,
        ["station_id"],
        "request_ts",
        order,
        tick_seconds=MINUTE,
    )
    category = when(col("event_ts").isNotNull(), pm25_category(col("pm25_color_id")))
    return joined.drop(*REVISION_ORDER).withColumn("pm25_category", category)
