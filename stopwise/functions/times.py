"""Conversions for service times, service dates, epoch seconds and time zones.

Timestamps are `TIMESTAMP_NTZ`. Nothing here depends on the session time zone or the current time.
"""

from __future__ import annotations

from datetime import UTC, datetime
from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_contains,
    call_function,
    convert_timezone,
    expr,
    lit,
    split,
    timestamp_add,
    unix_date,
    when,
)

from stopwise.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 3600
DAY = 86400

# The maximum epoch second that is converted to a timestamp (January 3001).
LAST_EPOCH_SECOND = 32_536_771_199

# IANA names of fixed offsets, which Spark accepts although Java does not list them as regions.
_FIXED_ZONES = ("EST", "GMT+0", "GMT-0", "HST", "MST")

_SERVICE_TIME_PATTERN = r"^[0-9]{1,3}:[0-9]{1,3}:[0-9]{1,3}\z"
_SERVICE_DATE_PATTERN = r"^(?!0000)[0-9]{8}\z"


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _as_utc(value: datetime) -> datetime:
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def timestamp_literal(value: datetime | None) -> Column:
    """Convert a datetime to a UTC timestamp literal. Naive datetimes are assumed to be UTC."""
    iso_string = value and _as_utc(value).replace(tzinfo=None).isoformat()
    return lit(iso_string).cast("timestamp_ntz")


def utc_day(value: datetime) -> str:
    """Return the UTC date of a datetime as yyyy-MM-dd."""
    return _as_utc(value).date().isoformat()


def datetime_to_epoch(value: datetime) -> int:
    """Convert a datetime to whole epoch seconds. Naive datetimes are assumed to be UTC."""
    return int(_as_utc(value).timestamp())


def service_seconds(column: str) -> Column:
    """Parse `h:m:s` into seconds into the service day; null if malformed. Hours may exceed 23."""
    hours = f"bigint(substring_index({column}, ':', 1))"
    minutes = f"bigint(substring_index(substring_index({column}, ':', -2), ':', 1))"
    seconds = f"bigint(substring_index({column}, ':', -1))"
    total = f"{hours} * {HOUR} + {minutes} * {MINUTE} + {seconds}"
    return expr(f"CASE WHEN {column} RLIKE r'{_SERVICE_TIME_PATTERN}' THEN {total} END")


def service_date(column: str) -> Column:
    """Parse a `yyyyMMdd` string into a date; null if it is invalid."""
    return expr(service_date_sql(column))


def service_date_sql(expression: str) -> str:
    iso_date_sql = f"concat(left({expression}, 4), '-', substr({expression}, 5, 2), '-', substr({expression}, 7))"
    return f"CASE WHEN {expression} RLIKE r'{_SERVICE_DATE_PATTERN}' THEN try_cast({iso_date_sql} AS date) END"


def from_epoch(seconds: ColumnOrName) -> Column:
    """Convert seconds since 1970-01-01 00:00 to a timestamp."""
    return timestamp_add("SECOND", as_column(seconds), _epoch())


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to whole seconds since 1970-01-01 00:00."""
    return (as_column(timestamp) - _epoch()).cast("long")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since 1970-01-01 00:00."""
    return call_function(
        "div", as_column(timestamp) - _epoch(), expr("INTERVAL '0.000001' SECOND")
    )


def valid_epoch_or_null(seconds: ColumnOrName) -> Column:
    """Return a feed's epoch seconds, or null if they are unset (zero) or out of range."""
    seconds = as_column(seconds)
    return when(seconds.between(1, LAST_EPOCH_SECOND), seconds)


def epoch_to_local(seconds: ColumnOrName, zone: str = "UTC") -> Column:
    """Convert a feed's epoch seconds to wall-clock time in `zone`; null if out of range."""
    seconds = as_column(seconds)
    utc = when(seconds.between(0, LAST_EPOCH_SECOND), from_epoch(seconds))
    return utc if zone == "UTC" else convert_timezone(lit("UTC"), lit(zone), utc)


def midnight_epoch(date: ColumnOrName) -> Column:
    """Return midnight of a date as seconds since 1970-01-01 00:00."""
    return unix_date(as_column(date)).cast("long") * DAY


def service_day_start(date: ColumnOrName, zone: ColumnOrName) -> Column:
    """Return the start of a service day in epoch seconds: local noon minus twelve hours.

    This is local midnight, except on daylight saving time transition days.
    """
    zone = as_column(zone)
    utc_midnight = midnight_epoch(date)
    noon = convert_timezone(zone, lit("UTC"), from_epoch(utc_midnight + 12 * HOUR))
    start = epoch_seconds(noon) - 12 * HOUR
    return when(zone.isin("UTC", "Etc/UTC"), utc_midnight).otherwise(start)


def valid_zone_or_utc(zone: ColumnOrName) -> Column:
    """Return the time zone name if it is in the IANA database, otherwise `UTC`."""
    zone = as_column(zone)
    is_valid = array_contains(split(lit(" ".join(_iana_zones())), " "), zone)
    return when(is_valid, zone).otherwise("UTC")


@cache
def _iana_zones() -> tuple[str, ...]:
    regions = (
        SparkSession.active()._jvm.java.time.ZoneId.getAvailableZoneIds().toString()
    )
    names = (
        name
        for name in regions.strip("[]").split(", ")
        if not name.startswith("SystemV/")
    )
    return tuple(sorted({*names, *_FIXED_ZONES}))
