"""Calendar helpers for zoneless timestamps.

Month filters are written as half-open timestamp ranges so that they reach
the Parquet scan as pushed filters; a formatted month label would not.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | date | datetime | None) -> date:
    """A date from a date, timestamp or ISO text; ``None`` means today, the clock's date."""
    if value is None:
        return date.today()
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value)[:10])


def month_start(d: date, months_back: int = 0) -> datetime:
    """Midnight of the first day of ``d``'s month, ``months_back`` months earlier."""
    index = d.year * 12 + (d.month - 1) - months_back
    return datetime(index // 12, index % 12 + 1, 1)


def month_range(d: date, months_back: int = 0) -> tuple[datetime, datetime]:
    """``[start, end)`` of the calendar month ``months_back`` months before ``d``'s."""
    return month_start(d, months_back), month_start(d, months_back - 1)


def day_start(d: date, days: int = 0) -> datetime:
    return datetime(d.year, d.month, d.day) + timedelta(days=days)


def ts_literal(value: datetime) -> Column:
    """A zoneless timestamp literal."""
    return F.lit(value).cast("timestamp_ntz")


def in_range(ts: Column, start: datetime, end: datetime) -> Column:
    """``start <= ts < end`` as a filter the scan can use."""
    return (ts >= ts_literal(start)) & (ts < ts_literal(end))


def month_label(ts: str | Column) -> Column:
    """``'yyyy-MM'`` of a timestamp."""
    return F.date_format(ts, "yyyy-MM")


def month_index(label: Column) -> Column:
    """Months since year 0 of a ``'yyyy-MM'`` label, for month arithmetic."""
    return F.substring(label, 1, 4).cast("int") * 12 + F.substring(label, 6, 2).cast("int") - 1
