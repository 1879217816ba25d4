"""Compute row indexes and quantiles within groups that may be too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    log1p,
    percentile_approx,
    row_number,
    signum,
    spark_partition_id,
)

from hazelot.operators.tuning import apply_join_hint
from hazelot.session import materialize

ONE_TASK_ROWS = 200_000

# An approximate quantile's rank error is at most 1 / QUANTILE_ACCURACY of its group's row count.
QUANTILE_ACCURACY = 2000

# Values in a histogram bucket are within about 0.4% of each other; the bigint range spans about 22,000 buckets.
_BANDS_PER_LOG = 256


def add_row_index(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    name: str,
    rows: int,
) -> DataFrame:
    """Add a zero-based row index within each group of at most ``rows`` rows. ``order`` must have no ties.

    Above `ONE_TASK_ROWS`, range partitions are indexed separately and offset by the sizes of preceding partitions.
    """

    def row_index_within(*partition_keys: str) -> Column:
        return (
            row_number()
            .over(Window.partitionBy(*partition_keys).orderBy(*order))
            .cast("bigint")
            - 1
        )

    if rows <= ONE_TASK_ROWS:
        return df.withColumn(name, row_index_within(*by))
    partitioned = materialize(
        df.repartitionByRange(*by, *order).withColumn("_range", spark_partition_id())
    )
    cumulative_count = F.sum("count").over(Window.partitionBy(*by).orderBy("_range"))
    partition_sizes = partitioned.groupBy(*by, "_range").count()
    offsets = partition_sizes.select(
        *by, "_range", (cumulative_count - col("count")).alias("_offset")
    )
    indexed = partitioned.withColumn(name, row_index_within(*by, "_range")).join(
        apply_join_hint(offsets), [*by, "_range"]
    )
    return indexed.select(*df.columns, (col(name) + col("_offset")).alias(name))


def approximate_quantiles(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    count_name: str,
) -> DataFrame:
    """Return each group's exact non-null count and its named ``quantiles``, estimated from mergeable sketches."""
    estimates = percentile_approx(column, list(quantiles.values()), QUANTILE_ACCURACY)
    quantile_columns = (
        estimates[index].alias(name) for index, name in enumerate(quantiles)
    )
    return df.groupBy(*by).agg(count(column).alias(count_name), *quantile_columns)


def exact_median(counts: DataFrame, group: str, column: str, weight: str) -> DataFrame:
    """Compute the exact ``median`` per ``group``, given the ``weight`` of each distinct non-null value.

    Spark's ``median`` collects all of a group's values in one task. This instead uses a fine-grained
    histogram to locate the bucket containing the median, and sorts only the values in that bucket.
    """
    value = col(column).cast("double")
    weights = col(weight)
    bucket = signum(value) * floor(log1p(F.abs(value)) * _BANDS_PER_LOG)
    bucketed = counts.withColumn("band", bucket.cast("int"))

    group_window = Window.partitionBy(group)
    histogram = bucketed.groupBy(group, "band").agg(F.sum(weight).alias("in_band"))
    histogram = histogram.withColumns(
        {
            "total": F.sum("in_band").over(group_window),
            "below_band": F.sum("in_band").over(group_window.orderBy("band"))
            - col("in_band"),
        }
    )

    def contains_median(weight_below: Column, size: Column) -> Column:
        return col("total").between(2 * weight_below, 2 * (weight_below + size))

    median_buckets = histogram.filter(
        contains_median(col("below_band"), col("in_band"))
    )
    cumulative_weight = F.sum(weight).over(
        Window.partitionBy(group, "band").orderBy(column)
    )
    candidates = bucketed.join(median_buckets, [group, "band"])
    candidates = candidates.withColumn(
        "below", col("below_band") + cumulative_weight - weights
    )
    return (
        candidates.filter(contains_median(col("below"), weights))
        .groupBy(group)
        .agg(avg(value).alias("median"))
    )
