"""Date and time arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    timestamp_seconds,
    unix_seconds,
    weekday,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def period_number(timestamp: Column, period_seconds: int) -> Column:
    """Return the number of whole periods of ``period_seconds`` between the Unix epoch and ``timestamp``."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return timestamp_seconds(
        period_number(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return date_sub(day, weekday(day))
