"""Calendar attributes and durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """yyyymmdd as a bigint."""
    return F.date_format(d, "yyyyMMdd").cast("bigint")


def week_of_year(d: Column) -> Column:
    """Weeks starting on Sunday, numbered 0-53; days before the first Sunday are week 0.

    ``weekofyear`` gives ISO weeks, which differ on most days.
    """
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("bigint")


def month_name(d: Column) -> Column:
    """Full English month name, e.g. 'January'."""
    return F.date_format(d, "MMMM")


def day_name(d: Column) -> Column:
    """Full English day name, e.g. 'Sunday'."""
    return F.date_format(d, "EEEE")


def is_weekend(d: Column) -> Column:
    """Saturday or Sunday."""
    return F.dayofweek(d).isin(1, 7)


def month_label(ts: Column) -> Column:
    """'yyyy-MM' of a date or time."""
    return F.date_format(ts, "yyyy-MM")


def duration_seconds(start: Column, end: Column) -> Column:
    """Whole-second boundaries crossed between two wall-clock times.

    Both ends are truncated to the second first, so 0.9 s to 1.1 s counts 1.
    """
    return F.timestamp_diff(
        "SECOND", F.date_trunc("second", start), F.date_trunc("second", end)
    ).cast("bigint")
