"""Exact arithmetic on timestamps, independent of the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def time_bucket_start(timestamp: Column | str, bucket_micros: int) -> Column:
    """Return the start of the fixed-width time bucket containing ``timestamp``, in epoch microseconds."""
    return F.unix_micros(timestamp) - F.pmod(F.unix_micros(timestamp), bucket_micros)
