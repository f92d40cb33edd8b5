"""Time arithmetic on epoch milliseconds, independent of the session's time zone."""

from __future__ import annotations

from datetime import date, timedelta
from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    sequence,
    timestamp_millis,
    trunc,
    unix_date,
    unix_millis,
    when,
)

from hoptally.functions.columns import as_column

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

# Record timestamps are unsigned 32-bit epoch seconds.
MAX_EPOCH_SECONDS = 2**32 - 1


def is_epoch_seconds(seconds: Column | str) -> Column:
    """Check whether a value is plausible epoch seconds, rather than negative or in milliseconds."""
    return as_column(seconds).between(0, MAX_EPOCH_SECONDS)


def floor_to(value: Column | str, width: Column | int) -> Column:
    """Round ``value`` down to a multiple of ``width``, including for negative values."""
    value = as_column(value)
    return value - pmod(value, lit(width))


def explode_periods(
    start: Column | str, end: Column | str, width: Column | int
) -> Column:
    """Generate the start time of each period of length ``width`` overlapping ``[start, end]``."""
    return explode(sequence(floor_to(start, width), floor_to(end, width), lit(width)))


def utc_day(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(floor(as_column(epoch_ms) / DAY_MS).cast("int"))


def hour_of_day(epoch_ms: Column | str) -> Column:
    """Extract the hour of day (0-23) from epoch milliseconds."""
    return pmod(floor(as_column(epoch_ms) / HOUR_MS), lit(24)).cast("int")


def day_start_ms(day: Column | str) -> Column:
    """Convert a date column to epoch milliseconds at midnight UTC."""
    return unix_date(day).cast("long") * DAY_MS


def date_to_epoch_ms(day: date) -> int:
    """Convert a Python date to epoch milliseconds at midnight UTC."""
    return (day - date(1970, 1, 1)).days * DAY_MS


def epoch_ms_to_date(epoch_ms: int) -> date:
    """Convert epoch milliseconds to a UTC date, clamped to the range that ``date`` supports."""
    epoch_ms = min(
        max(epoch_ms, date_to_epoch_ms(date.min)), date_to_epoch_ms(date.max)
    )
    return date(1970, 1, 1) + timedelta(epoch_ms // DAY_MS)


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def time_grains(epoch_ms: Column | str) -> dict[str, Column]:
    """Truncate a timestamp to day, hour, minute and second, as columns for ``withColumns``."""
    return {
        "day": utc_day(epoch_ms),
        "hour_ms": floor_to(epoch_ms, HOUR_MS),
        "minute_ms": floor_to(epoch_ms, MINUTE_MS),
        "second_ms": floor_to(epoch_ms, SECOND_MS),
    }


@cache
def _region_names() -> tuple[str, ...]:
    """Return the IANA region IDs known to Spark's JVM, excluding obsolete ``SystemV/`` zones."""
    query = "SELECT reflect('java.time.ZoneId', 'getAvailableZoneIds')"
    zone_ids = SparkSession.active().sql(query).first()[0].strip("[]").split(", ")
    return tuple(
        zone for zone in zone_ids if "/" in zone and not zone.startswith("SystemV/")
    )


def is_region(zone_col: str) -> Column:
    """Check whether ``zone_col`` holds an exact IANA region ID, such as ``Europe/Rome``."""
    return expr(f"`{zone_col}` IN {_region_names()}")


def to_local_time_ms(epoch_ms: Column | str, zone_col: str) -> Column:
    """Shift a timestamp to local time in the zone in ``zone_col``; null if not an IANA region."""
    local_ts = from_utc_timestamp(timestamp_millis(epoch_ms), col(zone_col))
    return when(is_region(zone_col), unix_millis(local_ts))
