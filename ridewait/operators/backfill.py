"""Back-fill: turn each pickup into the remaining-wait samples it implies.

A rider picked up in bucket ``b`` after ``w`` seconds was waiting during the
``k = floor(w / period)`` buckets before it, with ``d * period`` seconds left
in bucket ``b - d``.  The pickup's own bucket gets no sample and ``k < 1``
(including negative waits) gives none.  Buckets wrap backwards past midnight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ridewait.config import SECONDS_PER_DAY, check_period


# Nobody waits a century; a longer wait is a broken value, and its samples could not be counted out.
LONGEST_WAIT_S = 36_525.0 * SECONDS_PER_DAY


def whole_periods(wait: str, period_s: int):
    """``floor(wait / period)``; null for waits that give no number of samples (see :func:`uncounted_waits`)."""
    w = F.col(wait)
    return F.when(F.abs(w) <= F.lit(LONGEST_WAIT_S), F.floor(w / F.lit(float(period_s))))


def uncounted_waits(pickups: DataFrame, wait: str = "wait_s") -> DataFrame:
    """Pickups whose wait names no number of samples, with the ``reason``."""
    w = F.col(wait)
    reason = F.when(F.isnan(w), F.lit("nan_wait")).when(F.abs(w) == F.lit(float("inf")), F.lit("infinite_wait")) \
        .when(w > F.lit(LONGEST_WAIT_S), F.lit("wait_over_a_century"))
    return pickups.withColumn("reason", reason).where(F.col("reason").isNotNull())


def steps_back(rows: DataFrame, periods: str, n_buckets: int) -> DataFrame:
    """A row for each ``d`` from 1 to the column ``periods``; none where it is below 1 or null.

    Rows are expanded by days, then within a day, so a wait of any length
    needs no array of more than a day's buckets.
    """
    k = F.col(periods)
    days = F.when(k >= 1, F.sequence(F.lit(0).cast("bigint"), F.expr(f"({periods} - 1) div {n_buckets}")))
    left = F.least(F.lit(n_buckets).cast("bigint"), k - F.col("_day") * n_buckets)
    return (rows.withColumn("_day", F.explode(days))
            .withColumn("d", F.explode(F.sequence(F.lit(1).cast("bigint"), left)))
            .withColumn("d", F.col("d") + F.col("_day") * n_buckets).drop("_day"))


def weighted_samples(pickups: DataFrame, period_s: int = 60, bucket: str = "time_bucket",
                     wait: str = "wait_s", keys: tuple[str, ...] = ("zone",)) -> DataFrame:
    """The samples of :func:`backfill_samples`, grouped before expansion.

    Pickups that share their bucket, ``keys`` and whole periods waited imply
    identical samples, so they are counted first (partial aggregation
    collapses them map-side) and each group is expanded once with its count
    as ``weight``.  The expansion then grows with distinct groups (at most
    buckets x zones x periods) instead of with pickups.
    """
    check_period(period_s)
    n_buckets = SECONDS_PER_DAY // period_s
    groups = (pickups.select(F.col(bucket).alias("_b"), *keys, whole_periods(wait, period_s).alias("_k"))
              .where(F.col("_k") >= 1)
              .groupBy("_b", *keys, "_k").agg(F.count(F.lit(1)).alias("weight")))
    return (steps_back(groups, "_k", n_buckets)
            .select(F.pmod(F.col("_b") - F.col("d"), F.lit(n_buckets)).cast("int").alias(bucket), *keys,
                    (F.col("d") * F.lit(period_s)).cast("double").alias("eta_s"), "weight"))


def backfill_samples(pickups: DataFrame, period_s: int = 60, bucket: str = "time_bucket",
                     wait: str = "wait_s") -> DataFrame:
    """One row per pickup and ``d = 1..k``: ``d``, ``time_bucket`` and ``eta_s``.

    Waits below one period, NaN and infinite ones give no samples.  Other
    columns of ``pickups`` are kept.
    """
    check_period(period_s)
    n_buckets = SECONDS_PER_DAY // period_s
    return (steps_back(pickups.withColumn("_k", whole_periods(wait, period_s)), "_k", n_buckets).drop("_k")
            .withColumn("d", F.col("d").cast("int"))
            .withColumn(bucket, F.pmod(F.col(bucket) - F.col("d"), F.lit(n_buckets)).cast("int"))
            .withColumn("eta_s", (F.col("d") * F.lit(period_s)).cast("double")))
