"""Track by file name which files are new, pending transformation or ready to load.

Names must match exactly. To compare several folders at once, pass the column that identifies the folder in ``by``.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, substr

OUTPUT_PREFIX = "transformed_"
CSV = (".csv",)
CSV_OR_GZIP = (".csv", ".csv.gz")


def output_name(file_name: Column) -> Column:
    """Return the name of a raw file's transformed output."""
    return concat(lit(OUTPUT_PREFIX), file_name)


def filter_by_suffix(files: DataFrame, suffixes: Sequence[str] = CSV) -> DataFrame:
    """Keep files whose name ends in one of ``suffixes`` (case-sensitive)."""
    return files.filter(
        reduce(or_, (col("file_name").endswith(suffix) for suffix in suffixes))
    )


def map_to_raw_names(outputs: DataFrame) -> DataFrame:
    """Map transformed output names back to raw file names, dropping files without the output prefix."""
    name = col("file_name")
    raw_name = substr(name, lit(len(OUTPUT_PREFIX) + 1))
    return outputs.filter(name.startswith(OUTPUT_PREFIX)).withColumn(
        "file_name", raw_name
    )


def exclude_files(
    df: DataFrame, files: DataFrame, column: str = "file_name"
) -> DataFrame:
    """Drop the rows of ``df`` whose ``column`` matches a file name in ``files``."""
    return df.join(
        files.select(col("file_name").alias("_taken")),
        col(column) == col("_taken"),
        "anti",
    )


def get_pending_files(
    raw: DataFrame, transformed: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the raw CSV files that have no output in ``transformed``."""
    candidates = filter_by_suffix(raw).withColumn(
        "_output", output_name(col("file_name"))
    )
    outputs = transformed.select(*by, col("file_name").alias("_output"))
    return candidates.join(outputs, [*by, "_output"], "anti").select(*raw.columns)


def get_ready_files(
    raw: DataFrame, transformed: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the outputs in ``transformed`` whose raw file still exists, with that file's ``raw_name``."""
    name = col("file_name")
    expected = raw.select(
        *by, output_name(name).alias("file_name"), name.alias("raw_name")
    )
    return transformed.join(expected, [*by, "file_name"])
