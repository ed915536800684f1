"""Batch replays of the topic that reproduce what the live job would show.

``minute_snapshots``: the live statistics after each one-minute micro-batch
(records grouped by arrival minute), from the same mergeable ride state as
the stream, advanced with a running maximum over arrival minutes.

``order_disagreements``: rides whose final state differs between event-time
order and arrival order, both folds computed in one aggregation by ride.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ridewait.functions.grid import grid_zone
from ridewait.functions.timebuckets import minute_of_day
from ridewait.operators.ridestate import (
    arrival_order, event_order, outstanding_col, state_agg_columns, zone_col,
)
from ridewait.operators.stats import eta_stats
from ridewait.plans.history import state_intervals, weighted_minutes, with_eta


def _with_zone(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("zone", grid_zone("longitude", "latitude"))


def minute_snapshots(records: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per (batch minute, zone): statistics after all records up to that minute.

    ``records`` are all topic records (any record makes its arrival minute a
    batch); ``parsed`` the accepted ones with ``arrival_ts``.
    """
    minute = F.date_trunc("minute", F.col("arrival_ts"))
    bounds = records.agg(F.min(minute).alias("lo"), F.max(minute).alias("hi")).first()
    if bounds.lo is None:
        return records.sparkSession.createDataFrame(
            [], "batch_minute timestamp, zone int, n bigint, avg_eta double, p90_eta double, clock_bucket int")
    start = F.lit(bounds.lo)
    n_minutes = int((bounds.hi - bounds.lo).total_seconds() // 60) + 1
    index = F.floor((F.unix_micros("arrival_ts") - F.unix_micros(start)) / F.lit(60_000_000.0)).cast("long")

    iv = state_intervals(_with_zone(parsed), event_order(), index, n_minutes).where(F.col("zone").isNotNull())
    per_minute = eta_stats(weighted_minutes(iv, ["zone", "eta_s"]), ["i", "zone"], weight="w")

    batches = records.select(index.alias("i")).distinct()
    newest = parsed.groupBy(index.alias("i")).agg(F.max("ts").alias("_ts"))
    running = Window.orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    clock = (batches.join(newest, on="i", how="left")
             .select("i", minute_of_day(F.max("_ts").over(running)).alias("clock_bucket")))
    return (per_minute.join(clock, on="i", how="inner")
            .select(F.timestamp_add("MINUTE", F.col("i"), start).alias("batch_minute"),
                    "zone", "n", "avg_eta", "p90_eta", "clock_bucket"))


def order_disagreements(parsed: DataFrame) -> DataFrame:
    """Rides outstanding in one order only, or in both with another zone or ETA."""
    states = (with_eta(_with_zone(parsed)).groupBy("ride_id")
              .agg(*state_agg_columns(event_order(), "e_"), *state_agg_columns(arrival_order(), "a_")))
    e_out, a_out = outstanding_col("e_"), outstanding_col("a_")
    sides = states.select(
        "ride_id",
        F.when(e_out, zone_col("e_")).cast("int").alias("event_zone"),
        F.when(e_out, F.col("e_upd.v")).alias("event_eta"),
        F.when(a_out, zone_col("a_")).cast("int").alias("arrival_zone"),
        F.when(a_out, F.col("a_upd.v")).alias("arrival_eta"),
        e_out.alias("_e"), a_out.alias("_a"))
    differ = (F.col("_e") != F.col("_a")) | (F.col("_e") & (
        ~F.col("event_zone").eqNullSafe(F.col("arrival_zone"))
        | ~F.col("event_eta").eqNullSafe(F.col("arrival_eta"))))
    return sides.where(differ).drop("_e", "_a")
