"""Conversions between UTC dates and epoch milliseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS


def to_epoch_day(day: date) -> int:
    """Return the number of days since 1970-01-01."""
    return (day - date(1970, 1, 1)).days


def start_of_day_ms(day: date) -> int:
    """Return the start of a UTC day in epoch milliseconds."""
    return to_epoch_day(day) * DAY_MS


def epoch_day_from_ms(epoch_ms: Column) -> Column:
    return F.floor(epoch_ms / DAY_MS)


def utc_date_from_ms(epoch_ms: Column) -> Column:
    return F.date_from_unix_date(epoch_day_from_ms(epoch_ms).try_cast("int"))


def to_utc_date(timestamp: Column | str) -> Column:
    return utc_date_from_ms(F.unix_millis(timestamp))
