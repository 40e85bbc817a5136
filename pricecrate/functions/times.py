"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def slot_offset(timestamp: Column, duration: timedelta) -> Column:
    """Return the offset of ``timestamp``, in microseconds, within its tumbling window of length ``duration``."""
    return F.pmod(F.unix_micros(timestamp), F.lit(to_micros(duration)))


def time_slot(timestamp: Column, duration: timedelta) -> Column:
    """Return the index, from the Unix epoch, of the tumbling window of length ``duration`` containing ``timestamp``."""
    return F.call_function(
        "div",
        F.unix_micros(timestamp) - slot_offset(timestamp, duration),
        F.lit(to_micros(duration)),
    )


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(time_slot(timestamp, DAY).cast("int"))


def utc_week(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the Monday of its UTC week."""
    return F.trunc(utc_day(timestamp), "week")


def utc_month(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the first day of its UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def add_duration(timestamp: Column, duration: timedelta) -> Column:
    """Add exactly ``duration`` to ``timestamp``; adding an interval would follow the session time zone's DST rules."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def time_bounds(df: DataFrame, start_col: str, end_col: str) -> tuple[Column, Column]:
    """Return the minimum ``start_col`` and maximum ``end_col`` as literals for file skipping; null if ``df`` is empty."""
    bounds = df.agg(
        F.min(F.unix_micros(start_col)), F.max(F.unix_micros(end_col))
    ).first()
    return tuple(F.timestamp_micros(F.lit(bound).cast("bigint")) for bound in bounds)


def exceeds_duration(duration: timedelta, start: Column, end: Column) -> Column:
    """Check whether ``end`` is more than ``duration`` after ``start``."""
    return F.unix_micros(end) - F.unix_micros(start) > to_micros(duration)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded to two decimal places."""
    elapsed_micros = (F.unix_micros(end) - F.unix_micros(start)).cast("decimal(20,0)")
    return (elapsed_micros / 1_000_000).cast("decimal(18,2)")
