"""Date, duration and timestamp expressions. All times are UTC, and no result depends on the session time zone.

Departures and arrivals are represented as whole minutes since the Unix epoch.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_sub,
    expr,
    floor,
    hour,
    substring_index,
    timestamp_add,
    unix_date,
    weekday,
    when,
)

MINUTES_PER_DAY = 24 * 60

_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DURATION_PATTERN = r"^-?[0-9]{1,2}:[0-5][0-9]\z"


def parse_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date. Invalid input, including year 0, returns null."""
    return when(
        text.rlike(_DATE_PATTERN) & ~text.startswith("0000"), text.try_cast("date")
    )


def parse_duration(text: Column) -> Column:
    """Parse ``H:MM`` or ``HH:MM``, with an optional leading minus, into signed minutes. Invalid input returns null."""
    hours = F.abs(substring_index(text, ":", 1).try_cast("int"))
    minutes = substring_index(text, ":", -1).try_cast("int")
    sign = when(text.startswith("-"), -1).otherwise(1)
    return when(text.rlike(_DURATION_PATTERN), sign * (hours * 60 + minutes))


def iso_weekday(date: Column | str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date) + 1


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date, weekday(date))


def hour_start(timestamp: Column) -> Column:
    return timestamp_add(
        "HOUR", hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def epoch_minute(date: Column | str, minute_of_day: Column) -> Column:
    return unix_date(date).cast("bigint") * MINUTES_PER_DAY + minute_of_day


def epoch_microsecond(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return ((timestamp - _epoch()).cast("decimal(20, 6)") * 1_000_000).cast("bigint")


def epoch_minute_to_timestamp(minute: Column | str) -> Column:
    """Convert minutes since the Unix epoch to a timestamp."""
    return timestamp_add("MINUTE", minute, _epoch())


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, rounded toward negative infinity."""
    return floor((end - start).cast("decimal(20, 6)")).cast("bigint")


def time_bucket_index(timestamp: Column, bucket_minutes: int) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp, counting from the Unix epoch."""
    return floor(seconds_between(_epoch(), timestamp) / (bucket_minutes * 60))


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
