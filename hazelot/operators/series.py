"""Find gaps and islands (runs of consecutive periods) in each entity's time series.

Rows are first aggregated to at most one per entity and period. The size of each entity's sort then depends
on the time range rather than the row count, so a hot key costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, row_number, unix_micros

from hazelot.functions.dates import period_number, period_start


def find_gaps(
    df: DataFrame, keys: Sequence[str], time: str, threshold_seconds: int
) -> DataFrame:
    """Find adjacent timestamps, ``last_before`` and ``first_after``, more than ``threshold_seconds`` apart.

    Such a gap cannot fit within one period of that length, so only each period's min and max are needed.
    """
    periods = df.groupBy(
        *keys, period_number(col(time), threshold_seconds).alias("period")
    ).agg(F.min(time).alias("first_after"), F.max(time).alias("last"))
    last_before = (
        lag("last")
        .over(Window.partitionBy(*keys).orderBy("first_after"))
        .alias("last_before")
    )
    gap_micros = unix_micros("first_after") - unix_micros("last_before")
    return periods.select(*keys, last_before, "first_after").filter(
        gap_micros > threshold_seconds * 1_000_000
    )


def find_consecutive_periods(
    df: DataFrame, keys: Sequence[str], time: str, period_seconds: int, measure: Column
) -> DataFrame:
    """Find the maximal runs of consecutive periods that each contain at least one row.

    Each run has the start times of its ``first`` and ``last`` periods, its period count as ``length``,
    and the maximum of ``measure`` as ``peak``.
    """
    periods = df.groupBy(
        *keys, period_number(col(time), period_seconds).alias("period")
    ).agg(F.max(measure).alias("peak"))
    # Period and row number increase together within a run, so their difference identifies the run.
    run_id = col("period") - row_number().over(
        Window.partitionBy(*keys).orderBy("period")
    )
    runs = periods.withColumn("spell", run_id).groupBy(*keys, "spell")
    return runs.agg(
        period_start(F.min("period"), period_seconds).alias("first"),
        period_start(F.max("period"), period_seconds).alias("last"),
        count("*").alias("length"),
        F.max("peak").alias("peak"),
    ).drop("spell")
