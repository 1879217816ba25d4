"""Strict number parsing, and floating-point arithmetic that never raises."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_substr,
    replace,
    rint,
    rpad,
    signum,
    substring_index,
    try_divide,
    when,
)

# ASCII digits with an optional sign, decimal point and exponent. No surrounding characters are allowed.
NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
INTEGER = r"\A[+-]?\d++\z"
NON_FINITE = r"(?i)\A(?:[+-]?inf(?:inity)?|nan)\z"

_LONG_DIGITS = 19


def is_number(text: Column) -> Column:
    """Check whether ``text`` is strictly numeric. A plain cast would also accept ' 1', '1d' and 'Infinity'."""
    return text.rlike(NUMBER)


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a double, or return null if it is not numeric."""
    return when(is_number(text), text.try_cast("double"))


def parse_double(text: Column) -> Column:
    """Parse ``text`` like `parse_number`, but also accept infinities and NaN."""
    return when(is_number(text) | text.rlike(NON_FINITE), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed digit string as a bigint, or return null on invalid input or overflow."""
    return when(text.rlike(INTEGER), text.try_cast("bigint"))


def parse_whole(text: Column) -> Column:
    """Parse a 64-bit whole number in any notation ('4', '4.0', '4e3') as a bigint, or return null if invalid.

    The decimal point is shifted with string operations because casting through double or decimal would round.
    """
    mantissa = regexp_extract(text, r"[\d.]+", 0)
    exponent = coalesce(regexp_substr(text, lit(r"(?<=[eE]).+")), lit("0")).try_cast(
        "int"
    )
    digits = btrim(replace(mantissa, lit(".")), lit("0"))
    leading_zeros = length(regexp_extract(replace(mantissa, lit(".")), r"\A0*", 0))
    integer_width = (
        exponent.cast("bigint")
        + length(substring_index(mantissa, ".", 1))
        - leading_zeros
    )
    integer_text = concat(
        regexp_extract(text, r"\A-?", 0),
        rpad(digits, integer_width.try_cast("int"), "0"),
    )
    return (
        when(text.rlike(INTEGER), text.try_cast("bigint"))
        .when(text.isNull() | ~is_number(text), None)
        .when(digits == "", 0)
        .when(
            integer_width.between(length(digits), _LONG_DIGITS),
            integer_text.try_cast("bigint"),
        )
    )


def is_finite(value: Column) -> Column:
    """Check whether ``value`` is finite, propagating nulls. NaN gives false since Spark sorts it above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def divide(dividend: Column, divisor: Column) -> Column:
    """Divide as doubles. Division by zero gives infinity with the dividend's sign, and 0/0 gives NaN."""
    dividend = dividend.cast("double")
    divisor = divisor.cast("double")
    return when(divisor == 0, signum(dividend) * math.inf).otherwise(
        try_divide(dividend, divisor)
    )


def round_half_even(value: Column, digits: int) -> Column:
    """Round half to even as NumPy does, by scaling, rounding and rescaling in floating point.

    ``round`` and ``bround`` use the decimal representation and give different results for values such as 23/40.
    """
    scale = 10.0**digits
    return rint(value * scale) / scale
