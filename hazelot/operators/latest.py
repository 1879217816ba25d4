"""Select the latest row per entity, either overall or as of a requested time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    isnotnull,
    last,
    lit,
    pmod,
    struct,
    xxhash64,
)

from hazelot.functions.dates import DAY, period_number
from hazelot.session import materialize

REQUEST_SALT_BUCKETS = 256

# Maximum number of entities to broadcast, at one 64-bit hash each.
MAX_MARKS = 2**20


def latest_per_entity(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row by ``order`` for each value of ``keys``, with nulls sorting lowest.

    ``aggregates`` are computed over all of the entity's rows. The remaining columns break ties, so the
    result never depends on row order. Each task shuffles only one row per entity, regardless of skew.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order)]
    latest_row = F.max(struct(*order, *other_columns)).alias("_newest")
    aggregated = df.groupBy(*keys).agg(
        latest_row, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return aggregated.select(*keys, "_newest.*", *aggregates).select(
        *df.columns, *aggregates
    )


def compute_time_ranges(df: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Materialize the min and max ``time`` for each value of ``keys`` as ``first_seen`` and ``last_seen``."""
    return materialize(
        df.groupBy(*keys).agg(
            F.min(time).alias("first_seen"), F.max(time).alias("last_seen")
        )
    )


def filter_latest_candidates(
    df: DataFrame, spans: DataFrame, keys: Sequence[str], time: str
) -> DataFrame:
    """Prefilter ``df`` without a shuffle, keeping every row at its entity's ``last_seen`` from `compute_time_ranges`.

    `latest_per_entity` sorts all rows that a task reads, so it helps to prune long histories first. Some older
    rows may remain, and filtering is skipped if there are more than `MAX_MARKS` entities.
    """
    if spans.count() > MAX_MARKS:
        return df
    latest_hashes = spans.select(xxhash64(*keys, "last_seen").alias("_mark"))
    return df.join(
        broadcast(latest_hashes), xxhash64(*keys, time) == col("_mark"), "semi"
    )


def join_as_of(
    requests: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    request_time: str,
    order: Sequence[str],
    tick_seconds: int = 1,
) -> DataFrame:
    """Join each request to its entity's latest ``history`` row at or before the request time.

    ``order`` lists the history timestamp, which must be aligned to ``tick_seconds``, followed by the
    tie-breakers. Requests with no match, or with a null key or time, get nulls.

    The history is deduplicated to one version per entity and tick, and the requests to one lookup per
    entity, tick and salt. The combined timeline is forward-filled within each day, seeded with the last
    version before that day. This avoids a many-to-many join, bounds each task's sort by the time range,
    and spreads even requests for the same entity and timestamp across many tasks.
    """
    other_columns = [name for name in history.columns if name not in (*keys, *order)]
    tick = period_number(col(order[0]), tick_seconds).alias("_tick")
    versions = history.select(
        *keys, tick, struct(*order, *other_columns).alias("_version")
    ).filter(isnotnull("_tick"))
    salt = pmod(F.hash(*requests.columns), lit(REQUEST_SALT_BUCKETS))
    salted = requests.withColumns(
        {"_tick": period_number(col(request_time), tick_seconds), "_salt": salt}
    )
    join_keys = ["_tick", *keys, "_salt"]
    # The leading hash lets the sorts below order most rows without comparing their keys.
    partition_keys = ["_hash", *keys, "_day"]
    latest_version = F.max("_version").alias("_version")
    timeline = (
        salted.select(*join_keys)
        .dropna()
        .unionByName(versions, allowMissingColumns=True)
        .withColumn("_day", floor(col("_tick") * tick_seconds / DAY))
        .withColumn("_hash", xxhash64(*keys, "_day"))
        .groupBy(*partition_keys, "_tick", "_salt")
        .agg(latest_version)
    )

    def forward_fill_requests(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("_version", last("_version", True).over(window)).filter(
            isnotnull("_salt")
        )

    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_versions = timeline.groupBy(*partition_keys).agg(
        F.max("_salt").alias("_salt"), latest_version
    )
    day_starts = forward_fill_requests(daily_versions, prior_days_window).drop("_salt")
    # Nulls sort first, so a day's seed row precedes its ticks and a tick's version precedes its lookups.
    day_window = (
        Window.partitionBy(*partition_keys)
        .orderBy("_tick", "_salt")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches = forward_fill_requests(
        timeline.unionByName(day_starts, allowMissingColumns=True), day_window
    )
    joined = salted.join(
        matches.select(*join_keys, "_version").hint("merge"), join_keys, "left"
    )
    return joined.select(*requests.columns, "_version.*")
