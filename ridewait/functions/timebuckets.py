"""Cyclic time-of-day buckets and message time formats.

Buckets fold every date onto one day: only the UTC wall-clock time of day
counts.  Seconds of day come from the epoch (``unix_seconds`` floors), so the
result does not depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, functions as F

from ridewait.config import SECONDS_PER_DAY, check_period

# Text form of message times in the log and on the topic.
LOG_TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Text form of times in the JSON export: a colon between date and time.
JSON_TS_FORMAT = "yyyy-MM-dd:HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def second_of_day(ts: Column | str) -> Column:
    """Seconds since UTC midnight, 0..86399."""
    return F.pmod(F.unix_seconds(_col(ts)), F.lit(SECONDS_PER_DAY)).cast("int")


def time_bucket(ts: Column | str, period_s: int = 60) -> Column:
    """Bucket of the time of day: ``second_of_day div period_s``."""
    check_period(period_s)
    return (second_of_day(ts) / F.lit(period_s)).cast("int")


def minute_of_day(ts: Column | str) -> Column:
    """Minute of the UTC day, 0..1439."""
    return time_bucket(ts, 60)


def wrap_bucket(bucket: Column, n_buckets: int) -> Column:
    """Non-negative modulo, for buckets that cross midnight backwards."""
    return F.pmod(bucket, F.lit(n_buckets)).cast("int")


def hour_start(ts: Column | str) -> Column:
    """The time truncated to its hour."""
    return F.date_trunc("hour", _col(ts))


def parse_ts(text: Column | str, pattern: str = LOG_TS_FORMAT) -> Column:
    """Strict parse of a message time; invalid text (hour 25, 30 Feb) gives null."""
    return F.try_to_timestamp(_col(text), F.lit(pattern))


def format_ts(ts: Column | str, pattern: str = LOG_TS_FORMAT) -> Column:
    """A time as text in ``pattern`` (the log's format by default)."""
    return F.date_format(_col(ts), pattern)


def utc_time(value: str | datetime) -> Column:
    """A time literal; text and datetimes without a zone are UTC, whatever the driver's time zone.

    The session time zone must be UTC, as all jobs set it.
    """
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp")
