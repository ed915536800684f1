"""The typical day: remaining wait of waiting riders per time of day and zone.

Pickups carry each ride's true total wait.  Each in-grid pickup is bucketed
by its time of day and zone, back-filled into one sample per whole period
the rider waited, and the samples are aggregated per (bucket, zone).  All
dates fold onto one day and nothing divides by the number of days.

Plan shape: scan with the type filter pushed down, de-duplicate pickups
(the only shuffle of raw rows, about 1/150 of the archive), then expand and
aggregate with map-side partial aggregation and one exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ridewait.config import SECONDS_PER_DAY, SERVICE_GRID, GridSpec, check_period
from ridewait.functions.encode import encode_stats, serving_key
from ridewait.functions.grid import grid_zone
from ridewait.functions.timebuckets import time_bucket
from ridewait.operators.backfill import backfill_samples, steps_back, weighted_samples, whole_periods
from ridewait.operators.stats import eta_stats
from ridewait.operators.validate import ARCHIVE_COLUMNS, valid_messages

CELL_KEYS = ["time_bucket", "zone"]


# Columns of a pickup the typical day needs; copies agree on all of them.
PICKUP_COLUMNS = ("seq", "ts", "longitude", "latitude", "value_s")


def archive_pickups(archive: DataFrame, columns: tuple[str, ...] = ARCHIVE_COLUMNS) -> DataFrame:
    """Valid pickup messages, one per ``seq``, with the given stored columns."""
    return valid_messages(archive, msg_types=("PKP",), columns=columns)


def bucket_pickups(pickups: DataFrame, period_s: int = 60, grid: GridSpec = SERVICE_GRID,
                   keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """``keep`` columns + ``time_bucket, zone, wait_s`` of every pickup inside the grid."""
    return (pickups
            .select(*keep, time_bucket("ts", period_s).alias("time_bucket"),
                    grid_zone("longitude", "latitude", grid).alias("zone"),
                    F.col("value_s").alias("wait_s"))
            .where(F.col("zone").isNotNull()))


def typical_day(bucketed: DataFrame, period_s: int = 60, approx: bool = False,
                accuracy: int = 10_000) -> DataFrame:
    """``time_bucket, zone, n, avg_eta, p90_eta`` from bucketed pickups.

    The exact statistics use weighted samples (pickups with the same bucket,
    zone and whole periods counted once); the sketch takes one row per
    sample, as ``percentile_approx`` has no weights.
    """
    check_period(period_s)
    pickups = bucketed.select("time_bucket", "zone", "wait_s")
    if approx:
        return eta_stats(backfill_samples(pickups, period_s), CELL_KEYS, approx=True, accuracy=accuracy)
    return eta_stats(weighted_samples(pickups, period_s), CELL_KEYS, weight="weight")


def typical_day_from_archive(archive: DataFrame, period_s: int = 60, grid: GridSpec = SERVICE_GRID,
                             approx: bool = False) -> DataFrame:
    """The whole batch job over an archive of messages."""
    pickups = archive_pickups(archive, PICKUP_COLUMNS)
    return typical_day(bucket_pickups(pickups, period_s, grid), period_s, approx)


def iso_weekday(ts: str = "ts"):
    """ISO weekday of a time in the session zone: 1 = Monday .. 7 = Sunday."""
    return (F.pmod(F.dayofweek(ts) + 5, F.lit(7)) + 1).cast("int")


def typical_week(pickups: DataFrame, period_s: int = 60, grid: GridSpec = SERVICE_GRID) -> DataFrame:
    """The typical day kept apart per weekday: ``weekday, time_bucket, zone`` cells.

    A sample belongs to the weekday of the bucket it stands for, which is the
    day before the pickup when the back-fill crosses midnight (or earlier for
    waits over a day).  Pickups are counted per weekday, bucket, zone and whole
    periods before the expansion, as for the typical day.
    """
    n_buckets = buckets_per_day(period_s)
    bucketed = bucket_pickups(pickups, period_s, grid, keep=("ts",)) \
        .withColumn("_w", iso_weekday("ts"))
    groups = (bucketed.select(F.col("time_bucket").alias("_b"), "zone", "_w",
                              whole_periods("wait_s", period_s).alias("_k"))
              .where(F.col("_k") >= 1)
              .groupBy("_b", "zone", "_w", "_k").agg(F.count(F.lit(1)).alias("weight")))
    shifted = F.col("_b") - F.col("d")
    samples = (steps_back(groups, "_k", n_buckets)
               .select((F.pmod(F.col("_w") - 1 + F.floor(shifted / F.lit(n_buckets)), F.lit(7)) + 1)
                       .cast("int").alias("weekday"),
                       F.pmod(shifted, F.lit(n_buckets)).cast("int").alias("time_bucket"), "zone",
                       (F.col("d") * F.lit(period_s)).cast("double").alias("eta_s"), "weight"))
    return eta_stats(samples, ["weekday", *CELL_KEYS], weight="weight")


def serving_hashes(typical: DataFrame, period_s: int = 60) -> DataFrame:
    """One ``key, fields`` row per bucket: zone -> ``n,avg,p90``.

    A bucket holds at most one entry per grid zone, so each collected map
    is bounded by the grid size.
    """
    entry = F.struct(F.col("zone").cast("string").alias("k"),
                     encode_stats(F.col("n"), F.col("avg_eta"), F.col("p90_eta")).alias("v"))
    return (typical.groupBy("time_bucket")
            .agg(F.map_from_entries(F.collect_list(entry)).alias("fields"))
            .select(serving_key(period_s, F.col("time_bucket")).alias("key"), "fields"))


def buckets_per_day(period_s: int) -> int:
    """How many buckets of ``period_s`` a day has."""
    return SECONDS_PER_DAY // check_period(period_s)
