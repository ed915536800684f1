"""Batch analyses of the topic's raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ridewait.functions.grid import grid_zone
from ridewait.functions.timebuckets import JSON_TS_FORMAT, format_ts
from ridewait.operators.lines import accepted_messages, classify_lines, strip_line_end

RECORD_KEYS = ("topic_partition", "record_offset")


def parsed_records(records: DataFrame, strict: bool = False) -> DataFrame:
    """Accepted records as typed messages, keyed by partition and offset."""
    return accepted_messages(classify_lines(records), keep=(*RECORD_KEYS, "arrival_ts"), strict=strict)


def normalised_messages(parsed: DataFrame) -> DataFrame:
    """Messages keyed by ride with zone and ETA (null on a pickup)."""
    return parsed.select(*RECORD_KEYS, "ride_id", "msg_type",
                         grid_zone("longitude", "latitude").alias("zone"),
                         F.when(F.col("msg_type") != "PKP", F.col("value_s")).alias("eta_s"))


def duplicate_lines(records: DataFrame) -> DataFrame:
    """Texts sent more than once (line end removed), with copies and first arrival."""
    return (records.groupBy(strip_line_end(F.col("line")).alias("line"))
            .agg(F.count(F.lit(1)).alias("copies"), F.min("arrival_ts").alias("first_arrival"))
            .where(F.col("copies") >= 2))


def arrival_disorder(records: DataFrame, block_size: int = 1 << 16) -> DataFrame:
    """Per partition: how far accepted message times run backwards in offset order.

    A record is out of order when its time is before the largest time of
    accepted records with smaller offsets in its partition.  The running
    maximum is computed per block of ``block_size`` offsets (a window
    partition never exceeds that) and carried across blocks through the
    small table of block maxima, so one busy partition is not one task.
    """
    blk = F.floor(F.col("record_offset") / F.lit(block_size))
    acc = parsed_records(records).select("topic_partition", "record_offset", "ts").withColumn("_blk", blk)
    in_block = Window.partitionBy("topic_partition", "_blk").orderBy("record_offset") \
        .rowsBetween(Window.unboundedPreceding, -1)
    acc = acc.withColumn("_prev", F.max("ts").over(in_block))
    blocks = acc.groupBy("topic_partition", "_blk").agg(F.max("ts").alias("_bmax"))
    before = Window.partitionBy("topic_partition").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("topic_partition", "_blk", F.max("_bmax").over(before).alias("_carry"))
    joined = acc.join(carried, on=["topic_partition", "_blk"], how="inner")
    prev = F.greatest(F.col("_prev"), F.col("_carry"))
    lag = F.when(F.col("ts") < prev, F.unix_seconds(prev) - F.unix_seconds("ts"))
    per_part = joined.groupBy("topic_partition").agg(
        F.count(F.lit(1)).alias("accepted"), F.count(lag).alias("out_of_order"),
        F.coalesce(F.max(lag), F.lit(0)).cast("bigint").alias("max_lag_s"))
    totals = records.groupBy("topic_partition").agg(F.count(F.lit(1)).alias("records"))
    return (totals.join(per_part, on="topic_partition", how="left")
            .select("topic_partition", "records",
                    F.coalesce("accepted", F.lit(0)).cast("bigint").alias("accepted"),
                    F.coalesce("out_of_order", F.lit(0)).cast("bigint").alias("out_of_order"),
                    F.coalesce("max_lag_s", F.lit(0)).cast("bigint").alias("max_lag_s")))


def json_export_rows(records: DataFrame) -> DataFrame:
    """Accepted lines as four text members; the time gets a colon after the date."""
    classified = classify_lines(records)
    ok = classified.where(~F.col("is_header") & F.col("reason").isNull())
    return ok.select(format_ts("ts", JSON_TS_FORMAT).alias("timestamp"),
                     F.get(F.col("_fields"), 3).alias("longitude"),
                     F.get(F.col("_fields"), 4).alias("latitude"),
                     F.get(F.col("_fields"), 5).alias("wait_time"))


def feed_pickups(records: DataFrame) -> DataFrame:
    """Accepted pickup lines, identical texts once, as archive-shaped pickups.

    ``pickup_key`` is the line text (line end removed), which re-sent
    copies share.
    """
    classified = classify_lines(records)
    ok = classified.where(~F.col("is_header") & F.col("reason").isNull() & (F.col("msg_type") == "PKP"))
    return (ok.select(F.col("_text").alias("pickup_key"), "seq", "ts", "longitude", "latitude", "value_s")
            .distinct())
