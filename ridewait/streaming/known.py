"""Start a live view with the rides that are already known.

The state of a ride depends on three of its messages at most: the newest pickup,
the newest request or update, and the newest of these with a zone.  So the past
is handed to a new live view as a small table of such messages, which the stream
reads before and beside its own records.  The table stays below the view's root:
a restart needs it, as its checkpoint counts it among the sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ridewait.sinks.snapshots import latest_snapshot, write_snapshot
from ridewait.streaming.state import INPUT_COLUMNS


def ranked_by_source(messages: DataFrame, source: int) -> DataFrame:
    """``messages`` ordered among those of the same time and type by ``source``, 0 before 1."""
    return messages.withColumn("o_r", F.col("o_r") * 2 + source)


def known_rides(messages: DataFrame) -> DataFrame:
    """The messages that hold the state of every ride, picked-up rides included.

    ``messages`` are the input of the live view.  Each ride comes down to three
    rows in the partial aggregation already, however many messages it sent.
    """
    message = F.struct("o_t", "o_r", "o_s", "zone", "eta_s", "is_pkp", "ts_us")
    newest = messages.groupBy("ride_id").agg(
        F.max(F.when(F.col("is_pkp"), message)).alias("pickup"),
        F.max(F.when(~F.col("is_pkp"), message)).alias("update"),
        F.max(F.when(~F.col("is_pkp") & F.col("zone").isNotNull(), message)).alias("placed"))
    kept = F.array_compact(F.array_distinct(F.array("pickup", "update", "placed")))
    return newest.select("ride_id", F.explode(kept).alias("m")).select("ride_id", "m.*").select(*INPUT_COLUMNS)


def after_known_rides(messages: DataFrame, known: DataFrame, root: str) -> DataFrame:
    """The stream ``messages`` together with ``known``, which the first start below ``root`` stores.

    Later starts take the stored table and don't compute ``known`` again.
    """
    spark = messages.sparkSession
    path = latest_snapshot(spark, f"{root}/known") or write_snapshot(known, f"{root}/known")
    return spark.readStream.schema(known.schema).parquet(path).unionByName(messages.select(*INPUT_COLUMNS))
