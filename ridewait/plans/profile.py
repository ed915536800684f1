"""Profiles of the message archive: sizes, busy seconds, loss, copies, audits.

Each is a grouped aggregate whose output is bounded by a property of the
data (seconds in the span, message types, rides), never a driver-side loop.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from ridewait.functions.encode import type_rank


def message_counts(archive: DataFrame) -> DataFrame:
    """Rows and distinct messages per stored type, invalid types included."""
    return (archive.groupBy("msg_type")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("seq").alias("messages")))


def messages_per_second(messages: DataFrame) -> DataFrame:
    """Messages per message time."""
    return messages.groupBy("ts").agg(F.count(F.lit(1)).alias("n"))


def modal_timestamps(messages: DataFrame) -> DataFrame:
    """Every second that carries the most messages, with all ties.

    The maximum comes from a distributed top-1 and is joined back on the
    count itself, so no cross join and no single-task window is needed.
    """
    counts = messages_per_second(messages)
    top = counts.orderBy(F.desc("n")).limit(1).select("n")
    return counts.join(top, on="n", how="inner").select("ts", "n")


def busiest_seconds(messages: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` seconds with the most messages, ties to the earlier second."""
    top = messages_per_second(messages).orderBy(F.desc("n"), F.asc("ts")).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("n"), F.asc("ts"))).alias("rank"),
                      "ts", "n")


def log_head(messages: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` messages in log order (time, lifecycle rank, ride, seq)."""
    order = [F.asc("ts"), F.asc("_rank"), F.asc("ride_id"), F.asc("seq")]
    top = messages.withColumn("_rank", type_rank(F.col("msg_type"))).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "seq", "ride_id", "ts", "longitude", "latitude", "value_s", "msg_type")


def hourly_message_counts(messages: DataFrame) -> DataFrame:
    """Messages per calendar hour and type."""
    return (messages.groupBy(F.date_trunc("hour", "ts").alias("hour_start"), "msg_type")
            .agg(F.count(F.lit(1)).alias("messages")))


def _runs(batches):
    """Consecutive runs ``[start, end]`` of the distinct numbers in each Arrow batch."""
    for batch in batches:
        seq = np.unique(batch["seq"].dropna().to_numpy(dtype=np.int64))
        if not len(seq):
            continue
        breaks = np.flatnonzero(np.diff(seq) != 1)
        starts = np.concatenate(([seq[0]], seq[breaks + 1]))
        ends = np.concatenate((seq[breaks], [seq[-1]]))
        yield pd.DataFrame({"start": starts, "end": ends})


def sequence_gaps(archive: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """Maximal runs of missing sequence numbers between the smallest and largest.

    Each task first compresses its sequence numbers into runs of consecutive
    values (the archive is stored in time order, so runs are long), and only
    runs are shuffled.  Runs are ordered by start inside blocks of
    ``block_size`` start values; the highest end seen before a run (inside its
    block, or carried from earlier blocks through the small table of block
    maxima) tells whether numbers are missing just before it.
    """
    runs = archive.select("seq").mapInPandas(_runs, "start long, end long") \
        .withColumn("_blk", F.floor(F.col("start") / F.lit(block_size)))
    within = Window.partitionBy("_blk").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_cover", F.max("end").over(within))
    blocks = runs.groupBy("_blk").agg(F.max("end").alias("_bmax"))
    earlier = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("_blk", F.max("_bmax").over(earlier).alias("_carry"))
    covered = F.greatest(F.col("_cover"), F.col("_carry"))
    return (runs.join(carried, on="_blk", how="inner")
            .where(F.col("start") > covered + 1)
            .select((covered + 1).alias("gap_start"), (F.col("start") - 1).alias("gap_end"))
            .withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1))


def late_messages(messages: DataFrame, shares: int = 16) -> DataFrame:
    """Requests and updates that landed after a pickup of their ride they precede.

    For message m and pickup p of the same ride: ``p.seq < m.seq`` and
    ``p.ts >= m.ts``; report the smallest such ``p.seq`` and the lag to it.

    Only a pickup later than all that landed before it can be that one, and only
    for messages sent since the latest of those, so each message meets one pickup
    at most.  The messages of a ride are dealt to ``shares`` groups: a car stuck
    sending updates doesn't fill one task.
    """
    before = Window.partitionBy("ride_id").orderBy("pkp_seq", "pkp_ts").rowsBetween(Window.unboundedPreceding, -1)
    pickups = (messages.where(F.col("msg_type") == "PKP")
               .select("ride_id", F.col("seq").alias("pkp_seq"), F.col("ts").alias("pkp_ts"))
               .withColumn("_since", F.max("pkp_ts").over(before))
               .where(F.col("_since").isNull() | (F.col("pkp_ts") > F.col("_since")))
               .withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))))
    updates = (messages.where(F.col("msg_type").isin("REQ", "ETA")).select("seq", "ride_id", "ts", "msg_type")
               .withColumn("_share", F.pmod("seq", F.lit(shares)).cast("int")))
    late = updates.join(pickups, on=["ride_id", "_share"], how="inner").where(
        (F.col("pkp_seq") < F.col("seq")) & (F.col("pkp_ts") >= F.col("ts"))
        & (F.col("_since").isNull() | (F.col("ts") > F.col("_since"))))
    return late.select("seq", "ride_id", "ts", "msg_type", "pkp_seq",
                       (F.unix_seconds("pkp_ts") - F.unix_seconds("ts")).alias("lag_s")).distinct()


def runaway_rides(messages: DataFrame, min_messages: int = 900) -> DataFrame:
    """Rides with more than ``min_messages`` messages (900 = 2 s updates over 30 min)."""
    return (messages.groupBy("ride_id")
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.count(F.when(F.col("msg_type") == "ETA", 1)).alias("n_eta"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.max(F.col("msg_type") == "PKP").alias("has_pkp"))
            .where(F.col("n_messages") > min_messages))


def ride_integrity(messages: DataFrame) -> DataFrame:
    """Per ride: messages of each type, time span, and whether the waits agree."""
    is_t = {t: F.col("msg_type") == t for t in ("REQ", "ETA", "PKP")}
    agg = messages.groupBy("ride_id").agg(
        F.count(F.when(is_t["REQ"], 1)).alias("n_req"),
        F.count(F.when(is_t["ETA"], 1)).alias("n_eta"),
        F.count(F.when(is_t["PKP"], 1)).alias("n_pkp"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.min(F.when(is_t["REQ"], F.col("ts"))).alias("_req_ts"),
        F.min(F.when(is_t["PKP"], F.struct("ts", "seq", "value_s"))).alias("_pkp"))
    observed = (F.unix_seconds(F.col("_pkp.ts")) - F.unix_seconds("_req_ts")).cast("bigint")
    return agg.select(
        "ride_id", "n_req", "n_eta", "n_pkp", "first_ts", "last_ts",
        F.col("_pkp.value_s").alias("pkp_wait"), observed.alias("observed_wait"),
        ((F.col("n_req") == 1) & (F.col("n_pkp") == 1) & (observed == F.col("_pkp.value_s")))
        .alias("complete"))
