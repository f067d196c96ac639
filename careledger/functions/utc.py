"""UTC timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    datediff,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
)

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def date_literal(day: date) -> Column:
    """Build a date literal from an ISO string so that time zone and calendar settings cannot shift it."""
    return lit(day.isoformat()).cast("date")


def shift_timestamp(ts: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to `ts`, treating a day as exactly 24 hours."""
    return timestamp_micros(unix_micros(ts) + to_micros(duration))


def floor_timestamp(ts: Column | str, interval: timedelta) -> Column:
    """Round `ts` down to a multiple of `interval` since the epoch."""
    epoch_micros = unix_micros(ts)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(interval))))


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the time from `start` to `end` as a fractional number of units."""
    return (unix_micros(end) - unix_micros(start)) / to_micros(unit)


def utc_date(ts: Column | str) -> Column:
    return date_from_unix_date(
        (unix_seconds(floor_timestamp(ts, DAY)) / DAY.total_seconds()).cast("int")
    )


def add_utc_months(ts: Column | str, months: int) -> Column:
    """Add calendar months to `ts`, preserving the time of day and clamping to month end if needed."""
    start_date = utc_date(ts)
    offset_days = datediff(add_months(start_date, months), start_date).cast("bigint")
    return timestamp_micros(unix_micros(ts) + offset_days * to_micros(DAY))


def utc_week(ts: Column | str) -> Column:
    """Return the Monday of the UTC week containing `ts`."""
    return trunc(utc_date(ts), "week")


def utc_month(ts: Column | str) -> Column:
    return trunc(utc_date(ts), "month")
