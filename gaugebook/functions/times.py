"""UTC date and time arithmetic. It is epoch-based and therefore independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    replace,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

HOUR = 3600
DAY = 24 * HOUR


def time_bucket_index(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def time_bucket_start(bucket_index: Column, bucket_seconds: int) -> Column:
    """Return the start timestamp of the bucket with the given index."""
    return timestamp_seconds(bucket_index * bucket_seconds)


def floor_time(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Round a timestamp down to the start of its time bucket."""
    return time_bucket_start(
        time_bucket_index(timestamp, bucket_seconds), bucket_seconds
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def format_iso_timestamp(timestamp: Column | str, separator: str = "T") -> Column:
    """Format a timestamp as ISO 8601 in UTC, such as ``2026-03-01T05:00:00+00:00``."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_string = timestamp_add("MICROSECOND", unix_micros(timestamp), epoch).cast(
        "string"
    )
    return concat(replace(utc_string, lit(" "), lit(separator)), lit("+00:00"))
