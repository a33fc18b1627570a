"""Conversions from raw strings to typed values.

Unparseable strings become null and never fail a job. Results are independent of the session time zone and ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    call_function,
    coalesce,
    expr,
    lit,
    timestamp_micros,
    when,
)

from quayside.functions.calendar import utc_day

ASCII_WHITESPACE = " \t\n\v\f\r"

# Accepted formats. Spark's casts are more permissive, so every cast is guarded by one of these patterns.
INTEGER_PATTERN = r"[+-]?\d++"
DECIMAL_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)"
ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
ISO_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_LOCAL_TIMESTAMP_PATTERN = (
    r"(?!0000)\d{4}(?:-\d\d?(?:-\d\d?(?:[T ]\d\d?:\d\d?(?::\d\d?(?:\.\d++)?)?)?)?)?"
)
_ZONED_TIMESTAMP_PATTERN = (
    r"(?!0000)\d{4}-\d\d?-\d\d?[T ]\d\d?:\d\d?:\d\d?(?:\.\d++)?(?:Z|[+-]\d\d:\d\d)"
)
_TRUNCATES_TO_ONE_PATTERN = r"\s*+\+?0*+1(?:\.\d*+)?\s*+"
_TRUNCATES_TO_ZERO_PATTERN = r"\s*+[+-]?(?:0++(?:\.\d*+)?|\.\d*+)\s*+"


def is_full_match(value: Column, pattern: str) -> Column:
    """Return whether the entire ``value`` matches the regular expression."""
    return value.rlike(rf"\A(?:{pattern})\z")


def to_text(value: Column) -> Column:
    """Convert empty strings to null, leaving other values unchanged."""
    return when(value != "", value)


def to_amount(value: Column) -> Column:
    """Parse a plain decimal, rounding to cents with ties away from zero. Return null on overflow."""
    return when(is_full_match(value, DECIMAL_PATTERN), value.try_cast("decimal(10,2)"))


def to_integer(value: Column) -> Column:
    """Parse optionally signed digits as a 32-bit integer."""
    return when(is_full_match(value, INTEGER_PATTERN), value.try_cast("int"))


def to_flag(value: Column) -> Column:
    """Parse a number as a boolean after truncating toward zero: 1 is true, 0 is false, anything else is null."""
    return (
        when(value == "1", True)
        .when(value == "0", False)
        .when(is_full_match(value, _TRUNCATES_TO_ONE_PATTERN), True)
        .when(is_full_match(value, _TRUNCATES_TO_ZERO_PATTERN), False)
    )


def _parse_utc_timestamp(value: Column) -> Column:
    """Parse a naive timestamp as UTC. A plain cast would use the session time zone."""
    since_epoch = value.try_cast("timestamp_ntz") - expr("TIMESTAMP_NTZ '1970-01-01'")
    return timestamp_micros(
        call_function("div", since_epoch, expr("INTERVAL '0.000001' SECOND"))
    )


def to_exact_time(value: Column) -> Column:
    """Parse a UTC timestamp in strict ``yyyy-MM-ddTHH:mm:ss`` format."""
    return when(
        is_full_match(value, f"{ISO_DATE_PATTERN}T{ISO_TIME_PATTERN}"),
        _parse_utc_timestamp(value),
    )


def to_exact_day(value: Column) -> Column:
    """Return the UTC date of the timestamp parsed by ``to_exact_time``."""
    return utc_day(to_exact_time(value))


def to_loose_time(value: Column) -> Column:
    """Parse a timestamp leniently, accepting anything from a bare year to fractional seconds with an offset.

    Missing components default to their minimum, and the time zone defaults to UTC.
    """
    trimmed = btrim(value, lit(ASCII_WHITESPACE))
    local_ts = when(
        is_full_match(trimmed, _LOCAL_TIMESTAMP_PATTERN), _parse_utc_timestamp(trimmed)
    )
    zoned_ts = when(
        is_full_match(trimmed, _ZONED_TIMESTAMP_PATTERN), trimmed.try_cast("timestamp")
    )
    # Fast path: nearly all timestamps use the strict format, which parses three times as fast.
    return coalesce(to_exact_time(value), local_ts, zoned_ts)


def to_loose_day(value: Column) -> Column:
    """Return the UTC date of the timestamp parsed by ``to_loose_time``."""
    return utc_day(to_loose_time(value))


def to_written_day(value: Column) -> Column:
    """Return the date part of a string accepted by ``to_loose_time``, ignoring its UTC offset."""
    return when(
        to_loose_time(value).isNotNull(),
        btrim(value, lit(ASCII_WHITESPACE)).try_cast("date"),
    )
