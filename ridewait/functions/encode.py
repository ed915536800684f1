"""Encodings shared by jobs and serving outputs."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def type_rank(msg_type: Column) -> Column:
    """Lifecycle order of a message type: REQ 0 < ETA 1 < PKP 2, else null."""
    return (F.when(msg_type == "REQ", 0).when(msg_type == "ETA", 1)
            .when(msg_type == "PKP", 2)).cast("int")


def encode_stats(n: Column, avg: Column, p90: Column) -> Column:
    """Serving value ``n,avg,p90`` such as ``3,120.0,168.0``."""
    return F.concat_ws(",", n.cast("string"), avg.cast("string"), p90.cast("string"))


def serving_key(period_s: int, bucket: Column) -> Column:
    """Serving key of a typical-day bucket, such as ``60b-42``."""
    return F.concat(F.lit(f"{period_s}b-"), bucket.cast("string"))
