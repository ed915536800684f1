"""Reproducible stand-in waits for trips that carry none."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from ridewait.functions.timebuckets import LOG_TS_FORMAT

# Mean of the exponential wait drawn for each ride, in seconds.
MEAN_WAIT_S = 300.0


def hash_uniform(key: Column) -> Column:
    """A number in [0, 1): the first 8 hex digits of md5(key) over 2^32.

    It depends only on the key, never on partitioning or row order, so any
    engine that computes md5 repeats it.
    """
    digits = F.substring(F.md5(key), 1, 8)
    return F.conv(digits, 16, 10).cast("double") / F.lit(4294967296.0)


def exponential_wait(medallion: Column, pickup_ts: Column, mean_s: float = MEAN_WAIT_S) -> Column:
    """``floor(-mean * ln(1 - u))`` with u hashed from ``medallion,pickup time``."""
    key = F.concat_ws(",", medallion, F.date_format(pickup_ts, LOG_TS_FORMAT))
    u = hash_uniform(key)
    return F.floor(F.lit(-mean_s) * F.log(F.lit(1.0) - u)).cast("int")
