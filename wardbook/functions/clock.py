"""Arithmetic on timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
HOUR = 3_600 * 1_000_000
DAY = 24 * HOUR
READMISSION_WINDOW = 30 * DAY


def to_epoch_micros(timestamp: str) -> Column:
    """Convert a TIMESTAMP_NTZ column to microseconds since the Unix epoch."""
    seconds = (
        f"CAST({timestamp} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS DECIMAL(20, 6))"
    )
    return F.expr(f"CAST({seconds} * 1000000 AS BIGINT)")


def datetime_to_epoch_micros(dt: datetime) -> int:
    """Convert a naive datetime to microseconds since the Unix epoch."""
    return (dt - datetime(1970, 1, 1)) // timedelta(microseconds=1)


def month_start(timestamp: str) -> Column:
    """Return the first day of the timestamp's calendar month."""
    return F.expr(f"trunc(CAST({timestamp} AS DATE), 'month')")


def week_start(timestamp: str) -> Column:
    """Return the Monday on or before the timestamp."""
    return F.expr(f"trunc(CAST({timestamp} AS DATE), 'week')")
