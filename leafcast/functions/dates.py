"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import lit, month, timestamp_add, trunc, year

from leafcast.domain import Period

GRAINS = ("day", "week", "month", "quarter", "year")

_EPOCH = date(1970, 1, 1)
_MILLIS_PER_DAY = 86_400_000


def period_start(day: Column, grain: str) -> Column:
    """Truncate ``day`` to the given grain. Weeks start on Monday."""
    if grain not in GRAINS:
        raise ValueError(f"unknown period {grain!r}; choose from {list(GRAINS)}")
    return day if grain == "day" else trunc(day, grain)


def month_number(timestamp: Column) -> Column:
    """Return the year and month of a date or timestamp as a yyyyMM integer."""
    return year(timestamp) * 100 + month(timestamp)


def midnight(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz``."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def epoch_millis(day: date) -> int:
    """Return the start of ``day`` in UTC as epoch milliseconds."""
    return (day - _EPOCH).days * _MILLIS_PER_DAY


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a ``timestamp_ntz`` in UTC."""
    return timestamp_add("MILLISECOND", millis, midnight(_EPOCH))


def is_date_in_period(day: Column, period: Period) -> Column:
    """Check whether a date is within the period, including both bounds."""
    return day.between(
        midnight(period.start).cast("date"), midnight(period.end).cast("date")
    )


def is_strictly_in_period(timestamp: Column, period: Period) -> Column:
    """Check whether a timestamp is within the period, excluding both midnight bounds."""
    return (timestamp > midnight(period.start)) & (timestamp < midnight(period.end))
