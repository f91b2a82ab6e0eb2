"""Time arithmetic on epoch milliseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_millis,
    unix_date,
    unix_millis,
)

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def floor_ms(epoch_ms: Column, interval_ms: int | Column) -> Column:
    """Round epoch milliseconds down to a multiple of the interval, including before 1970."""
    return epoch_ms - pmod(epoch_ms, lit(interval_ms))


def floor_time(timestamp: Column | str, interval_ms: int | Column) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned interval."""
    return timestamp_millis(floor_ms(unix_millis(timestamp), interval_ms))


def shift(timestamp: Column | str, offset_ms: int | Column) -> Column:
    return timestamp_millis(unix_millis(timestamp) + offset_ms)


def elapsed_ms(start: Column | str, end: Column | str) -> Column:
    return unix_millis(end) - unix_millis(start)


def periods_since_epoch(timestamp: Column | str, interval_ms: int) -> Column:
    """Return the number of whole intervals between the epoch and the timestamp."""
    return floor(unix_millis(timestamp) / interval_ms)


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return pmod(periods_since_epoch(timestamp, HOUR_MS), lit(24)).cast("int")


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(periods_since_epoch(timestamp, DAY_MS).cast("int"))


def local_day(timestamp: Column | str, time_zone: str) -> Column:
    return utc_day(from_utc_timestamp(timestamp, time_zone))


def day_start(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return timestamp_millis(unix_date(day).cast("long") * DAY_MS)
