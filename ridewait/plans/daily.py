"""Summaries of single dates that merge into the typical day of any set of dates.

A summary has, per minute of day and zone, the number of samples, the sum of their
ETAs and a quantile sketch of a few kilobytes at most.  Merging summaries
reads no pickups, so a typical day of the last days costs the same however
many riders they had.  A late pickup renews its own date's summary only.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, functions as F

from ridewait.operators.backfill import backfill_samples
from ridewait.operators.stats import P90
from ridewait.plans.typical import CELL_KEYS, bucket_pickups
from ridewait.sinks.snapshots import finished_snapshots, write_snapshot

# Keeps ranks within half a per cent; smaller cells are exact.
SKETCH_SIZE = 1000

SUMMARY_DDL = "day date, time_bucket int, zone int, n bigint, sum_eta double, etas binary, snapshot string"


def summarise_days(pickups: DataFrame, period_s: int = 60) -> DataFrame:
    """Per date of pickup and cell: ``n``, ``sum_eta`` and the sketch ``etas``.

    A sample belongs to the date of its pickup, also when the minute it stands
    for lies before midnight.
    """
    days = bucket_pickups(pickups, period_s, keep=("ts",)).select(F.to_date("ts").alias("day"), *CELL_KEYS, "wait_s")
    return backfill_samples(days, period_s).groupBy("day", *CELL_KEYS).agg(
        F.count("*").alias("n"), F.sum("eta_s").alias("sum_eta"),
        F.kll_sketch_agg_double("eta_s", SKETCH_SIZE).alias("etas"))


def store_days(pickups: DataFrame, root: str, period_s: int = 60) -> None:
    """Store the summaries of all dates of ``pickups``; each replaces the date's older one.

    ``pickups`` must hold all pickups of a date that it has any of.
    """
    write_snapshot(summarise_days(pickups, period_s), root)


def read_days(spark: SparkSession, root: str) -> DataFrame:
    """The newest stored summary of every date."""
    paths = finished_snapshots(spark, root)
    if not paths:
        raise FileNotFoundError(f"no summaries under {root}")
    rows = spark.read.schema(SUMMARY_DDL).option("basePath", root).parquet(*paths)
    newest = rows.groupBy("day").agg(F.max("snapshot").alias("snapshot"))
    return rows.join(newest, ["day", "snapshot"]).drop("snapshot")


def rolling_typical_day(summaries: DataFrame, first: date, last: date, days: int = 3) -> DataFrame:
    """For every day from ``first`` to ``last`` the typical day of the ``days`` dates before it."""
    until = F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", days)))
    merged = (summaries.withColumn("day", until)
              .where(F.col("day").between(F.lit(first), F.lit(last)))
              .groupBy("day", *CELL_KEYS)
              .agg(F.sum("n").alias("n"), F.sum("sum_eta").alias("sum_eta"),
                   F.kll_merge_agg_double("etas", SKETCH_SIZE).alias("etas")))
    return merged.select("day", *CELL_KEYS, "n", (F.col("sum_eta") / F.col("n")).alias("avg_eta"),
                         F.kll_sketch_get_quantile_double("etas", F.lit(P90)).alias("p90_eta"))
