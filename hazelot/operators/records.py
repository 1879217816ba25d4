"""Split ``(file_name, piece, text)`` pieces of CSV files into records, resolving columns by each file's header."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    concat,
    expr,
    get,
    isnull,
    least,
    lit,
    posexplode_outer,
    raise_error,
    transform,
    try_element_at,
    when,
)

from hazelot.functions.csv_text import (
    has_balanced_quotes,
    records_of,
    split_and_unquote_fields,
    parse_values,
)
from hazelot.operators.tuning import evaluate_once
from hazelot.schemas import quote_identifier

Normalizer = Callable[[Column], Column]


def parse_header(first_record: Column, normalize: Normalizer | None = None) -> Column:
    """Parse a file's first record into an array of column names."""
    names = split_and_unquote_fields(first_record)
    return transform(names, normalize) if normalize else names


def split_records(
    pieces: DataFrame,
    columns: Sequence[str] | Mapping[str, str] = (),
    normalize: Normalizer | None = None,
    split: Callable[[Column], Column] = parse_values,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Split ``pieces`` into one row per record without a shuffle. Use `value` to read any of ``columns``.

    Each row has its ``file_name`` and ``piece``, its ``record_no`` and the ``last_record_no`` within the
    piece, the raw ``record``, the ``values`` parsed by ``split``, and the header's field count as ``width``.
    The header is record 0 and is the only row with the ``names`` array. An unreadable file produces
    a single row with a null width. ``keep`` lists additional columns of ``pieces`` to pass through.

    Spark column names are case-insensitive, so headers that differ only in case need an alias-to-name mapping.
    """
    names, records = col("names"), col("records")
    is_readable = has_balanced_quotes(try_element_at(records, lit(-1)))
    requested_names = lit(
        list(columns.values() if isinstance(columns, Mapping) else columns)
    ).cast("array<string>")
    pieces = evaluate_once(pieces, records=records_of(col("text")))
    pieces = evaluate_once(
        pieces, names=when(is_readable, parse_header(get(records, 0), normalize))
    )
    pieces = evaluate_once(
        pieces,
        positions=transform(
            requested_names, lambda name: (array_position(names, name) - 1).cast("int")
        ),
        width=array_size(names),
        last_record_no=array_size(records) - 1,
    )
    exploded = posexplode_outer(when(names.isNotNull(), records)).alias(
        "record_no", "record"
    )
    positions_sql = ", ".join(
        f"positions[{index}] AS {quote_identifier(name)}"
        for index, name in enumerate(columns)
    )
    rows = pieces.select(
        "file_name",
        "piece",
        "names",
        "positions",
        "width",
        "last_record_no",
        *keep,
        exploded,
    )
    rows = rows.withColumns(
        {
            "names": when(is_header(), names),
            "positions": expr(f"struct({positions_sql})"),
        }
    )
    # One expression applied to each field, rather than one per column, keeps the generated code small.
    return evaluate_once(rows, values=split(col("record")))


def value(name: str) -> Column:
    """Return a record's string value for a column, or null for a null marker, short record or missing column."""
    return get("values", header_index(name))


def header_index(name: str) -> Column:
    """Return the zero-based index of a column's first occurrence in the header, or -1 if it is missing."""
    return expr(f"positions.{quote_identifier(name)}")


def has_columns(*names: str) -> Column:
    """Return whether a record's header contains all of ``names``, matched exactly."""
    return least(lit(0), *map(header_index, names)) == 0 if names else lit(True)


def is_header() -> Column:
    """Return whether a record is its piece's header."""
    return expr("record_no = 0")


def has_extra_fields() -> Column:
    """Return whether a record has more fields than its header."""
    return expr("array_size(`values`) > width")


def is_data_record() -> Column:
    """Return whether a record is a data record: it is not the header and has no extra fields."""
    return ~(is_header() | has_extra_fields())


def is_data_record_strict() -> Column:
    """Like `is_data_record`, but fail the job on an unreadable file."""
    unreadable_error = raise_error(concat(lit("unreadable file: "), "file_name"))
    return when(isnull("width"), unreadable_error).otherwise(is_data_record())


def filter_data_records(records: DataFrame, strict: bool = False) -> DataFrame:
    """Keep only data records. Unreadable files are skipped, or fail the job if ``strict``."""
    return records.filter(is_data_record_strict() if strict else is_data_record())
