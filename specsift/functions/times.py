"""Date and time helpers for ``TIMESTAMP_NTZ`` values interpreted as UTC.

All helpers are independent of the session time zone.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, trunc

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return timestamp.cast("date")


def utc_week_start(timestamp: Column) -> Column:
    """Return the Monday on or before the UTC date."""
    return trunc(utc_date(timestamp), "week")


def in_date_range(timestamp: Column, start_date: date, end_date: date) -> Column:
    """Build an inclusive date range filter that supports predicate pushdown."""
    start, end = (
        lit(day).cast("timestamp_ntz")
        for day in (start_date, end_date + timedelta(days=1))
    )
    return (timestamp >= start) & (timestamp < end)


def interval(duration: timedelta) -> Column:
    """Convert a timedelta to an interval literal for timestamp and interval arithmetic."""
    return expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the time from ``start`` to ``end``, truncated to whole seconds."""
    return (end - start).cast("bigint")


def seconds_since_epoch(timestamp: Column) -> Column:
    """Convert a timestamp to whole epoch seconds."""
    return seconds_between(expr(_EPOCH), timestamp)


def micros_since_epoch(timestamp: Column) -> Column:
    """Convert a timestamp to epoch microseconds."""
    return ((timestamp - expr(_EPOCH)).cast("decimal(18,6)") * 1_000_000).cast("bigint")


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp."""
    return expr(_EPOCH) + interval(timedelta(microseconds=1)) * micros
