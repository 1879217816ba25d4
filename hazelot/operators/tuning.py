"""Performance helpers that change the execution plan without affecting results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    inline_outer,
    lit,
    octet_length,
    struct,
)

BROADCAST_BYTES = 32 * 2**20

_CELL_BYTES = 16


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive ``columns`` so that each is evaluated once per row.

    With ``withColumn``, every downstream filter on such a column gets its own copy of the expression.
    """
    row = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline_outer(array(row)))


def repartition_if_small(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition ``df`` across all cores if its scan is too small to use them. Larger inputs are not shuffled.

    The scan is ``df`` itself, or ``like``, a simpler DataFrame that ``df`` was derived from without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    scan = df if like is None else like
    num_partitions = scan.rdd.getNumPartitions()
    # Spark targets one partition per core, either by packing many files or by splitting a few. In the latter
    # case, one partition may hold all the rows.
    is_well_partitioned = num_partitions > cores or num_partitions == cores <= len(
        scan.inputFiles()
    )
    return df if is_well_partitioned else df.repartition(cores)


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate an upper bound on each row's in-memory size in bytes. ``df`` must have a flat schema."""
    variable_width_columns = [
        name for name, sql_type in df.dtypes if sql_type in ("string", "binary")
    ]
    fixed_bytes = lit(_CELL_BYTES * (len(df.columns) + 1)).cast("bigint")
    return sum(
        (coalesce(octet_length(name), lit(0)) for name in variable_width_columns),
        fixed_bytes,
    )


def apply_join_hint(df: DataFrame, size_bytes: int | None = None) -> DataFrame:
    """Hint a broadcast join if ``df`` is at most `BROADCAST_BYTES`, and a sort-merge join otherwise.

    In a sort-merge join, adaptive query execution splits skewed partitions. Unless ``size_bytes`` is
    given, estimating the size scans ``df``, so it should be stored or materialized.
    """
    if size_bytes is None:
        size_bytes = df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0
    return broadcast(df) if size_bytes <= BROADCAST_BYTES else df.hint("merge")
