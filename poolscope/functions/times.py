"""UTC time arithmetic on epoch seconds, independent of the session time zone."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, struct, timestamp_seconds, to_csv

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MINUTES_PER_DAY = DAY // MINUTE


def floor_time(timestamp: str, bucket_seconds: int) -> Column:
    """Truncate the timestamp to the start of its time bucket."""
    epoch = f"unix_seconds({timestamp})"
    return expr(f"timestamp_seconds({epoch} - pmod({epoch}, {bucket_seconds}))")


def time_bucket_index(timestamp: str, bucket_seconds: int) -> Column:
    """Return the index of the timestamp's time bucket, counted from the Unix epoch."""
    return expr(f"floor(unix_seconds({timestamp}) / {bucket_seconds})")


def time_bucket_start(bucket_index: str, bucket_seconds: int) -> Column:
    """Return the start timestamp of a time bucket; the inverse of ``time_bucket_index``."""
    return expr(f"timestamp_seconds(({bucket_index}) * {bucket_seconds})")


def utc_day(timestamp: str) -> Column:
    """Return the timestamp's date in UTC."""
    return expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {DAY})))")


def format_utc(timestamp: str, pattern: str) -> Column:
    """Format the timestamp in UTC using a Spark datetime pattern."""
    return to_csv(struct(timestamp), {"timestampFormat": pattern, "timeZone": "UTC"})


def timestamp_literal(epoch_seconds: int | None) -> Column:
    """Build a timestamp literal that supports predicate pushdown."""
    return timestamp_seconds(lit(epoch_seconds).cast("bigint"))


def epoch_date(epoch_seconds: int) -> datetime.date:
    """Convert epoch seconds to a UTC date, for selecting daily partitions."""
    return datetime.date(1970, 1, 1) + datetime.timedelta(days=epoch_seconds // DAY)
