"""Profile CSV files: infer column types and detect header drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    bit_and,
    coalesce,
    col,
    count,
    lit,
    min_by,
    posexplode,
    regexp_extract,
    sort_array,
    when,
)

from hazelot.functions.csv_text import RECORD, has_balanced_quotes
from hazelot.functions.dates import parse_iso_date
from hazelot.functions.numbers import is_number, parse_integer
from hazelot.operators.records import (
    Normalizer,
    parse_header,
    is_header,
    has_extra_fields,
    split_records,
)
from hazelot.operators.tuning import evaluate_once

# Exceeding this many distinct column names indicates that the files do not belong in one table.
MAX_COLUMNS = 10_000

# One bit per type, narrowest first. A column gets the first type whose bit is set for all its values.
_TYPE_BITS = {"bigint": 1, "double": 2, "date": 4}


def infer_types(pieces: DataFrame) -> DataFrame:
    """Return each column's ``inferred_type`` per readable file, using all non-null values (counted in ``filled``)."""
    return _compute_type_bitmasks(pieces).select(
        "file_name",
        "position",
        "column_name",
        _narrowest_type(col("fits")).alias("inferred_type"),
        "filled",
    )


def infer_compatible_types(pieces: DataFrame) -> dict[str, list[str] | None]:
    """Map each exact column name in the files to the non-string types compatible with all its values.

    Types are listed narrowest first. Empty columns map to None. If a file repeats a name, the first column is used.
    """
    columns = (
        _compute_type_bitmasks(pieces)
        .groupBy("file_name", "column_name")
        .agg(
            min_by("fits", "position").alias("fits"),
            F.min("position").alias("position"),
        )
        .groupBy("column_name")
        .agg(bit_and("fits").alias("fits"), F.min("position").alias("position"))
        .orderBy("position", "column_name")
        .take(MAX_COLUMNS + 1)
    )
    if len(columns) > MAX_COLUMNS:
        raise ValueError(f"the files have more than {MAX_COLUMNS} different columns")
    return {
        name: (
            None
            if type_mask is None
            else [sql_type for sql_type, bit in _TYPE_BITS.items() if type_mask & bit]
        )
        for name, type_mask, _ in columns
    }


def detect_header_drift(
    pieces: DataFrame,
    expected_columns: Sequence[str],
    normalize: Normalizer | None = None,
) -> DataFrame:
    """Return one row per distinct header in the readable files, with its differences from ``expected_columns``."""

    def format_names(names: Column) -> Column:
        return array_join(sort_array(names), ",")

    text = col("text")
    header = col("header")
    expected = lit(list(expected_columns))
    layouts = (
        pieces.filter(
            (col("piece") == 0) & text.rlike(RECORD) & has_balanced_quotes(text)
        )
        .groupBy(
            parse_header(regexp_extract(text, RECORD, 0), normalize).alias("header")
        )
        .agg(count("*").alias("files"), F.min("file_name").alias("first_file"))
    )
    return layouts.select(
        array_join(header, ",").alias("header"),
        "files",
        "first_file",
        format_names(array_except(expected, header)).alias("missing_columns"),
        format_names(array_except(header, expected)).alias("extra_columns"),
    )


def _compute_type_bitmasks(pieces: DataFrame) -> DataFrame:
    records = split_records(pieces).filter(~has_extra_fields())
    exploded = posexplode(coalesce("names", "values")).alias("position", "cell")
    cells = records.select("file_name", "record_no", exploded)
    text = col("cell")
    type_mask = (
        when(is_header() | text.isNull(), None)
        .when(
            parse_integer(text).isNotNull(), _TYPE_BITS["bigint"] | _TYPE_BITS["double"]
        )
        .when(is_number(text), _TYPE_BITS["double"])
        .when(parse_iso_date(text).isNotNull(), _TYPE_BITS["date"])
        .otherwise(0)
    )
    # Grouping by the name instead of aggregating it avoids a sort over all cells.
    name = when(is_header(), text).alias("name")
    stats = evaluate_once(cells, fits=type_mask).groupBy("file_name", "position", name)
    stats = stats.agg(bit_and("fits").alias("fits"), count("fits").alias("filled"))
    return stats.groupBy("file_name", "position").agg(
        F.max("name").alias("column_name"),
        bit_and("fits").alias("fits"),
        F.sum("filled").alias("filled"),
    )


def _narrowest_type(type_mask: Column) -> Column:
    candidates = [
        when(type_mask.bitwiseAND(bit) != 0, sql_type)
        for sql_type, bit in _TYPE_BITS.items()
    ]
    return coalesce(*candidates, lit("string"))
