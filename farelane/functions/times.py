"""Expressions for timezone-naive (``timestamp_ntz``) timestamps.

Trip timestamps have no time zone. ``date_trunc``, ``date_format`` and ``timestamp_diff`` would convert them through
the session time zone and shift those that fall in a daylight-saving gap; the expressions here avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    hour,
    instr,
    lit,
    minute,
    replace,
    rpad,
    substring,
    timestamp_add,
    trunc,
    weekday,
    when,
)

from farelane.functions.columns import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
HOURS_PER_WEEK = 168

# Trips shorter than a minute or longer than three hours are outliers for travel-time analysis.
PLAUSIBLE_TRIP_SECONDS = (60, 10_800)

_EPOCH = datetime(1970, 1, 1)
_ISO_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?\z"
_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"


def time_literal(timestamp: datetime) -> Column:
    """Convert a Python datetime to a ``timestamp_ntz`` literal, regardless of the system time zone."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def date_of(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of the timestamp."""
    return as_column(timestamp).cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return trunc(date_of(timestamp), "month")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate the timestamp to the hour."""
    return timestamp_add(
        "HOUR", hour(timestamp), date_of(timestamp).cast("timestamp_ntz")
    )


def minute_start(timestamp: ColumnOrName) -> Column:
    """Truncate the timestamp to the minute."""
    return timestamp_add(
        "MINUTE",
        hour(timestamp) * 60 + minute(timestamp),
        date_of(timestamp).cast("timestamp_ntz"),
    )


def hour_of_week(timestamp: ColumnOrName) -> Column:
    """Return the hour of the week, from 0 (Monday 00:00) to 167 (Sunday 23:00)."""
    return weekday(date_of(timestamp)) * 24 + hour(timestamp)


def day_type_hour(timestamp: ColumnOrName) -> Column:
    """Return the hour of day as 0-23 on weekdays and 24-47 on weekends, since their traffic patterns differ."""
    return hour(timestamp) + when(weekday(date_of(timestamp)) >= 5, 24).otherwise(0)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact seconds from ``start`` to ``end``, as a decimal with six places."""
    return (as_column(end) - as_column(start)).try_cast("decimal(18,6)")


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded down."""
    return floor(seconds_between(start, end)).cast("bigint")


def trip_seconds() -> Column:
    """Return the trip duration in seconds, rounded down."""
    return whole_seconds_between("pickup_datetime", "dropoff_datetime")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return exact seconds since the Unix epoch, interpreting the timestamp as UTC."""
    return seconds_between(time_literal(_EPOCH), timestamp)


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return microseconds since the Unix epoch, interpreting the timestamp as UTC."""
    return (epoch_seconds(timestamp) * MICROS_PER_SECOND).cast("bigint")


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of ``epoch_micros``."""
    return timestamp_add("MICROSECOND", micros, time_literal(_EPOCH))


def format_iso_time(timestamp: ColumnOrName) -> Column:
    """Format as ISO 8601, e.g. ``2024-01-01T00:00:00``, with six fractional digits only if the fraction is nonzero."""
    text = replace(as_column(timestamp).cast("string"), lit(" "), lit("T"))
    padded = rpad(text, instr(text, ".") + 6, "0")
    return when(text.contains("."), padded).otherwise(text)


def parse_iso_time(text: ColumnOrName) -> Column:
    """Parse a valid ISO date and time separated by ``T`` or a space, returning null for anything else."""
    text = as_column(text)
    return when(text.rlike(_ISO_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_date_prefix(text: ColumnOrName) -> Column:
    """Parse the first ten characters as ``yyyy-MM-dd``, ignoring the rest. Invalid dates return null."""
    text = as_column(text)
    return when(text.rlike(_ISO_DATE_PATTERN), substring(text, 1, 10).try_cast("date"))


def hour_from_text(text: ColumnOrName) -> Column:
    """Extract the two-digit hour by position from an ISO timestamp string, without validating the rest."""
    digits = substring(text, 12, 2)
    return when(digits.rlike(r"\d\d"), digits.try_cast("int"))
