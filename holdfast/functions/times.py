"""Date and time arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum gap between event time and arrival time before a row is considered late.
ON_TIME_HOURS = 72


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day``."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def hours_interval(hours: int) -> Column:
    """Return an interval of the given number of hours."""
    return F.make_dt_interval(hours=F.lit(hours))


def day_of(column: str) -> Column:
    """Return the calendar date of a timestamp column."""
    return F.col(column).cast("date")


def month_of(column: str) -> Column:
    """Truncate a timestamp or date column to the first day of the month."""
    return F.trunc(day_of(column), "month")


def period_of(column: str, days: int) -> Column:
    """Return the index of the ``days``-day tumbling window that contains each timestamp."""
    return F.floor(F.unix_date(day_of(column)) / days)


def hour_of(column: str) -> Column:
    """Truncate a timestamp column to the hour."""
    return day_of(column).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(column)
    )


def in_date_range(column: str, start: date, end: date) -> Column:
    """Return true for timestamps from ``start`` (inclusive) to ``end`` (exclusive)."""
    return (F.col(column) >= start_of_day(start)) & (F.col(column) < start_of_day(end))


def in_month(column: str, month: date) -> Column:
    """Return true for timestamps in the same calendar month as ``month``."""
    start = month.replace(day=1)
    return in_date_range(
        column, start, date(start.year + start.month // 12, start.month % 12 + 1, 1)
    )


def count_started_days(timestamp: Column, days: Sequence[date]) -> Column:
    """Count the sorted ``days`` that start at or before ``timestamp``, using binary search."""

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        mid = (low + high) // 2
        is_before_mid = timestamp < start_of_day(days[mid])
        return F.when(is_before_mid, search(low, mid)).otherwise(search(mid + 1, high))

    return search(0, len(days))


def to_utc_instant(column: str) -> Column:
    """Interpret a ``timestamp_ntz`` column as UTC, at second precision, for functions that need a zone."""
    return F.timestamp_seconds(
        (F.col(column) - start_of_day(date(1970, 1, 1))).cast("bigint")
    )
