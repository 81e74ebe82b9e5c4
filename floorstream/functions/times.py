"""UTC date and time arithmetic, independent of the session time zone.

Durations are integer microseconds, so boundary comparisons are exact.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    lit,
    overlay,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

from floorstream.functions import ColumnOrName

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_DATE_TIME_PATTERN = rf"{_DATE_PATTERN}[T ]\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d+)?"
_ZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal. Naive datetimes are treated as UTC."""
    return lit(dt.replace(tzinfo=dt.tzinfo or UTC))


def epoch_day(dt: datetime) -> int:
    """Return the number of whole days since the Unix epoch. Naive datetimes are treated as UTC."""
    return (dt.replace(tzinfo=dt.tzinfo or UTC) - datetime.fromtimestamp(0, UTC)).days


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 string, assuming UTC if it has no time zone. Invalid input becomes null.

    Spark's cast is too lenient for unvalidated input: it parses ``12:30`` as that time today.
    """
    with_seconds = overlay(text, lit(":00"), len("yyyy-MM-ddTHH:mm") + 1, 0)
    normalized = (
        when(
            text.rlike(rf"\A{_DATE_TIME_PATTERN}{_SECONDS_PATTERN}{_ZONE_PATTERN}\z"),
            text,
        )
        .when(
            text.rlike(rf"\A{_DATE_TIME_PATTERN}{_SECONDS_PATTERN}\z"),
            concat(text, lit("Z")),
        )
        .when(text.rlike(rf"\A{_DATE_TIME_PATTERN}{_ZONE_PATTERN}\z"), with_seconds)
        .when(text.rlike(rf"\A{_DATE_TIME_PATTERN}\z"), concat(text, lit(":00Z")))
        .when(text.rlike(rf"\A{_DATE_PATTERN}\z"), concat(text, lit("T00:00:00Z")))
    )
    return normalized.try_cast("timestamp")


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", value - pmod(value, divisor), lit(divisor))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def shifted(timestamp: ColumnOrName, micros: Column | int) -> Column:
    """Add ``micros`` microseconds to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + micros)


def period_number(timestamp: ColumnOrName, period_micros: int) -> Column:
    """Return the number of whole periods between the Unix epoch and a timestamp."""
    return floor_div(unix_micros(timestamp), period_micros)


def period_start(timestamp: ColumnOrName, period_micros: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned period."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, period_micros))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(period_number(timestamp, HOUR), 24).cast("int")
