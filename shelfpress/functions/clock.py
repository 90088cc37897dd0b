"""UTC time bucketing, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the timestamp's bucket index since the epoch. ``width`` must be a whole number of seconds."""
    return F.floor(F.unix_seconds(timestamp) / width.total_seconds())


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    return F.timestamp_seconds(time_bucket(timestamp, timedelta(hours=1)) * 3600)


def day_partition_sql(width: timedelta) -> str:
    """Return SQL for the day partition of a ``slot`` of this width, modulo 1024 to bound the partition count."""
    return f"pmod(floor(slot * {width.total_seconds()}D / 86400), 1024)"
