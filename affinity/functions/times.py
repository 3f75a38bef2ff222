"""Arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import ceil, expr, floor

SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return seconds_between(start, end) / SECONDS_PER_HOUR


def epoch_seconds(time: Column) -> Column:
    """Return the whole seconds since the Unix epoch, treating the timestamp as UTC."""
    return seconds_between(expr(_EPOCH), time)


def add_hours(time: Column, hours: Column | int) -> Column:
    """Add a number of hours to a timestamp."""
    return time + expr("INTERVAL 1 HOUR") * hours


def floor_hour(time: Column) -> Column:
    """Round a timestamp down to the hour."""
    return add_hours(expr(_EPOCH), floor(epoch_seconds(time) / SECONDS_PER_HOUR))


def ceil_hour(time: Column) -> Column:
    """Round a timestamp up to the hour."""
    return add_hours(expr(_EPOCH), ceil(epoch_seconds(time) / SECONDS_PER_HOUR))


def date_label(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd``."""
    return time.cast("date").cast("string")
