"""Column expressions for parsing and formatting the CSV dialect of landing files.

Files are UTF-8 with an optional byte order mark. Records end in LF or CRLF, and empty lines are
skipped. A field that starts with a double quote may contain commas, line breaks and doubled quotes;
any other quote is treated as a literal. Whitespace is not trimmed.

Spark's CSV reader is unsuitable for these files: it maps all files to a single header by position, and
it cannot distinguish records with too few fields from those with too many, or return the raw record.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    startswith,
    substr,
    transform,
    try_validate_utf8,
    when,
)

from hazelot.functions.dates import format_timestamp, parse_iso_date, parse_timestamp
from hazelot.functions.numbers import parse_double, parse_whole

# Field values that are parsed as null.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "null",
    "NULL",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

BYTE_ORDER_MARK = b"\xef\xbb\xbf"

# All repeated groups are possessive, so matching takes linear time and long fields cannot overflow the stack.
_QUOTED_TEXT = r'(?:[^"]+|"")*+'
_QUOTED = rf'"{_QUOTED_TEXT}"'
_LITERAL_QUOTE = r'(?<=[^,\n])"'
_FIELD = r'(?>"[^"]*")*+[^,]*'
_QUOTES_CLOSED = rf'\A(?:[^"]+|{_LITERAL_QUOTE}|{_QUOTED})*+\z'

# Matches a record without its line ending. An unterminated quote consumes the rest of the input.
RECORD = rf'(?:[^"\r\n]+|{_LITERAL_QUOTE}|"{_QUOTED_TEXT}"?|\r(?!\n))++'
# Matches a record or an empty line, including its line ending.
LINE = rf'(?:[^"\n]+|{_LITERAL_QUOTE}|{_QUOTED})*+\n'
HEADER_LINE = rf"\A(?:\r?\n)*+{LINE}"


def strip_byte_order_mark(content: Column) -> Column:
    """Remove the leading byte order mark from ``content``, if present."""
    has_bom = startswith(content, lit(BYTE_ORDER_MARK))
    return when(has_bom, substr(content, lit(len(BYTE_ORDER_MARK) + 1))).otherwise(
        content
    )


def decode_file(content: Column) -> Column:
    """Decode file bytes to a string, or return null if they are not valid UTF-8."""
    return try_validate_utf8(strip_byte_order_mark(content).cast("string"))


def has_balanced_quotes(text: Column) -> Column:
    """Check whether all quoted fields are closed. ``text`` must start at a record boundary."""
    return text.rlike(_QUOTES_CLOSED)


def records_of(text: Column) -> Column:
    """Split ``text`` into raw CSV records."""
    return regexp_extract_all(text, lit(RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split ``record`` into raw fields, preserving quotes."""
    return regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)


def split_and_unquote_fields(record: Column) -> Column:
    """Split ``record`` into fields and unquote each one."""
    return transform(_split_fields_strip_simple_quotes(record), _unquote)


def parse_values(record: Column) -> Column:
    """Parse ``record`` into string values, converting quoted and unquoted null markers to null."""

    def null_if_marker(text: Column) -> Column:
        return when(~text.isin(list(NULL_MARKERS)), text)

    def parse_value(field: Column) -> Column:
        return when(field.startswith('"'), null_if_marker(_unquote(field))).otherwise(
            null_if_marker(field)
        )

    return transform(_split_fields_strip_simple_quotes(record), parse_value)


def parse_exact_values(record: Column) -> Column:
    """Parse ``record`` into string values, converting only unquoted empty fields to null."""
    return transform(
        _split_fields_strip_simple_quotes(record),
        lambda field: when(field != "", _unquote(field)),
    )


def quote(text: Column) -> Column:
    """Wrap ``text`` in double quotes and escape any embedded quotes."""
    return concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))


def quote_if_needed(text: Column) -> Column:
    """Quote ``text`` only if it would not round-trip as an unquoted field."""
    return when(text.rlike(r'[",\r\n\ufeff]'), quote(text)).otherwise(text)


def format_field(
    value: Column, sql_type: str, quote_fn: Callable[[Column], Column] = quote_if_needed
) -> Column:
    """Serialize ``value`` as a CSV field that can be cast back to ``sql_type``. Null becomes an empty field."""
    text = format_timestamp(value) if sql_type == "timestamp" else value.cast("string")
    return coalesce(text if sql_type in _PARSERS else quote_fn(text), lit(""))


def parse_field(text: Column, sql_type: str) -> Column:
    """Parse ``text`` as ``sql_type``, or return null if it is invalid for that type."""
    return text if sql_type == "string" else _PARSERS[sql_type](text)


def _split_fields_strip_simple_quotes(record: Column) -> Column:
    """Split like `split_fields`, but strip enclosing quotes in the common case of simple, non-empty quoted fields."""
    pattern = rf'"?((?<=")[^"]+(?=",)|(?<!"){_FIELD})"?,'
    matched_fields = regexp_extract_all(concat(record, lit(",")), lit(pattern), 1)
    # Fast path: without quotes every comma is a delimiter, and splitting is cheaper than matching each field.
    return when(record.contains('"'), matched_fields).otherwise(split(record, ","))


def _unquote(field: Column) -> Column:
    unescaped = replace(
        regexp_extract(field, rf'\A"({_QUOTED_TEXT})', 1), lit('""'), lit('"')
    )
    suffix = regexp_replace(field, rf"\A{_QUOTED}", "")
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)


_PARSERS = {
    "bigint": parse_whole,
    "double": parse_double,
    "date": parse_iso_date,
    "timestamp": parse_timestamp,
}
