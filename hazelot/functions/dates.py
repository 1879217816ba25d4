"""Date, time-of-day and timestamp helpers. Values without a time zone are treated as UTC."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    floor,
    lit,
    substring,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Date range of a 64-bit nanosecond timestamp. It also excludes Buddhist-era years.
FIRST_DAY = date(1677, 9, 22)
LAST_DAY = date(2262, 4, 11)

DATE = r"\A\d{4}-\d{1,2}-\d{1,2}\z"
ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
CLOCK_TIME = r"\A(?:[01]\d|2[0-3]):[0-5]\d\z"
_MINUTE_TIMESTAMP_PATTERN = r"\A\d{4}-\d{1,2}-\d{1,2}[ T]\d{1,2}:\d\d"
_SECOND_TIMESTAMP_PATTERN = _MINUTE_TIMESTAMP_PATTERN + r":\d\d(?:\.\d+)?"


def is_valid_date(text: Column) -> Column:
    """Check whether ``text`` is a valid date in strict YYYY-M-D format between `FIRST_DAY` and `LAST_DAY`."""
    return (
        text.isNotNull()
        & text.rlike(DATE)
        & text.try_cast("date").between(FIRST_DAY, LAST_DAY)
    )


def parse_date(text: Column) -> Column:
    """Parse ``text`` as a date, or return null if it fails `is_valid_date`."""
    return when(is_valid_date(text), text.try_cast("date"))


def parse_iso_date(text: Column) -> Column:
    """Parse ``text`` as a strict YYYY-MM-DD date in any year, or return null if it is invalid."""
    return when(text.rlike(ISO_DATE), text.try_cast("date"))


def is_clock_time(text: Column) -> Column:
    """Check whether ``text`` is a time in strict HH:mm format, from 00:00 to 23:59."""
    return text.isNotNull() & text.rlike(CLOCK_TIME)


def event_time(event_date: Column, time_of_day: Column) -> Column:
    """Combine ``event_date`` and ``time_of_day`` into a timestamp. ``time_of_day`` must pass `is_clock_time`."""
    hours = substring(time_of_day, 1, 2).try_cast("int")
    minutes = substring(time_of_day, 4, 2).try_cast("int")
    return timestamp_seconds(
        unix_date(event_date).cast("bigint") * DAY + hours * HOUR + minutes * MINUTE
    )


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 date with optional time and offset as a timestamp, or return null if it is invalid."""
    text_with_tz = (
        when(text.rlike(_SECOND_TIMESTAMP_PATTERN + r"(?:Z|[+-]\d\d:?\d\d)\z"), text)
        .when(text.rlike(_SECOND_TIMESTAMP_PATTERN + r"\z"), concat(text, lit("Z")))
        .when(text.rlike(_MINUTE_TIMESTAMP_PATTERN + r"\z"), concat(text, lit(":00Z")))
        .when(text.rlike(DATE), concat(text, lit(" 00:00:00Z")))
    )
    return text_with_tz.try_cast("timestamp")


def format_timestamp(timestamp: Column) -> Column:
    """Format ``timestamp`` as a UTC string that round-trips through `parse_timestamp` at microsecond precision."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = epoch + unix_micros(timestamp) * expr("INTERVAL '0.000001' SECOND")
    return concat(utc_ntz.cast("string"), lit("Z"))


def period_number(timestamp: Column, period_seconds: int) -> Column:
    """Return the number of periods from the Unix epoch to ``timestamp``, rounded down."""
    return floor(unix_seconds(timestamp) / period_seconds)


def period_start(period_index: Column, period_seconds: int) -> Column:
    """Return the start timestamp of a period, given its index from `period_number`."""
    return timestamp_seconds(period_index * period_seconds)


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are treated as UTC, whereas PySpark would use the system time zone."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def get_run_timestamp(now: datetime | None = None) -> datetime:
    """Return the reference timestamp for a run: ``now`` in UTC, defaulting to the current time."""
    return as_utc(now) if now else datetime.now(UTC)
