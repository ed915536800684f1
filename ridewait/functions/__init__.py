"""Column expressions: all native Spark expressions, usable in batch and stream."""

from ridewait.functions.grid import grid_zone
from ridewait.functions.timebuckets import (
    second_of_day, time_bucket, wrap_bucket, minute_of_day, hour_start, parse_ts, format_ts,
)
from ridewait.functions.waits import exponential_wait, hash_uniform
from ridewait.functions.encode import encode_stats, serving_key, type_rank

__all__ = [
    "grid_zone", "second_of_day", "time_bucket", "wrap_bucket", "minute_of_day", "hour_start",
    "parse_ts", "format_ts", "exponential_wait", "hash_uniform", "encode_stats", "serving_key",
    "type_rank",
]
