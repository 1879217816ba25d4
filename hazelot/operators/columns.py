"""Column and schema transformations. None of them shuffles, and all support streaming DataFrames."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    dayofmonth,
    lit,
    month,
    raise_error,
    when,
    year,
)

from hazelot.functions.csv_text import parse_field
from hazelot.functions.dates import is_valid_date, get_run_timestamp


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase every column name. Raise ``ValueError`` if this produces duplicate names."""
    return _apply_column_names(df, [name.lower() for name in df.columns])


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Apply ``renames``, ignoring missing columns. Raise ``ValueError`` if this produces duplicate names."""
    return _apply_column_names(df, [renames.get(name, name) for name in df.columns])


def derive_if_present(
    df: DataFrame, required_columns: Sequence[str], name: str, expr: Column
) -> DataFrame:
    """Add or overwrite the column ``name``, but only if ``df`` has all ``required_columns``."""
    return df.withColumn(name, expr) if set(required_columns) <= set(df.columns) else df


def drop_invalid_dates(df: DataFrame, column: str = "date") -> DataFrame:
    """Cast a string column to date, dropping rows without a valid date."""
    return df.filter(is_valid_date(col(column))).withColumn(
        column, col(column).try_cast("date")
    )


def add_date_parts(df: DataFrame, column: str = "date") -> DataFrame:
    """Add or overwrite ``year``, ``month`` and ``day``."""
    extractors = {"year": year, "month": month, "day": dayofmonth}
    return df.withColumns(
        {name: extract(column).cast("bigint") for name, extract in extractors.items()}
    )


def add_event_timestamp(df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add the processing time as ``event_timestamp``. It is a literal, so retried tasks produce the same value."""
    return df.withColumn("event_timestamp", lit(get_run_timestamp(now)))


def conform_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly. The job fails if a cast would lose or truncate a value."""
    source_types = dict(df.dtypes)
    if missing := [name for name in schema if name not in source_types]:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return df.select(
        *(
            _cast_lossless(name, source_types[name], sql_type).alias(name)
            for name, sql_type in schema.items()
        )
    )


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union ``batches`` by column name, filling missing columns with nulls."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )


def _apply_column_names(df: DataFrame, names: list[str]) -> DataFrame:
    if duplicates := sorted(
        name for name, count in Counter(names).items() if count > 1
    ):
        raise ValueError(f"column names coincide: {', '.join(duplicates)}")
    return df.toDF(*names)


def _cast_lossless(name: str, source_type: str, target_type: str) -> Column:
    column = col(name)
    if source_type == target_type:
        return column
    converted = (
        parse_field(column, target_type)
        if source_type == "string"
        else column.try_cast(target_type)
    )
    is_lossless = (
        converted == column
        if target_type == "bigint" and source_type != "string"
        else converted.isNotNull()
    )
    cast_error = raise_error(
        concat(lit(f"{name} is not a {target_type}: "), column.cast("string"))
    )
    return when(column.isNull() | is_lossless, converted).otherwise(cast_error)
