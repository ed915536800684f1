"""Compare every zone with the typical day while the stream runs.

The stream's rides are followed minute by minute of arrival, so a micro-batch
that catches up on many minutes publishes each of them as if it had come alone:

    records -> parse -> per-ride state by arrival minute
            -> foreachBatch: (zone, ETA) histogram through the batch's minutes,
               statistics, clock, typical day in force, labels

Typical days are published beside the stream with the time from which they are
in force.  Every micro-batch looks them up anew, so a rebuilt typical day takes
effect without a restart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ridewait.functions.grid import grid_zone
from ridewait.functions.timebuckets import minute_of_day
from ridewait.operators.lines import classify_lines
from ridewait.operators.stats import eta_stats
from ridewait.plans.history import compare_to_typical
from ridewait.plans.typical import CELL_KEYS
from ridewait.sinks.batches import batch_ids, batch_path, latest_batch, previous_batch, write_batch
from ridewait.streaming.state import (
    EMPTY, INPUT_COLUMNS, NULL_KEY, STATE_SCHEMA, merge, newest_messages, order_columns, resolve,
)

# Stands for the ride of records without a message; they still make their minute a batch.
NO_RIDE = NULL_KEY

CHANGES_DDL = "minute bigint, zone int, eta_s double, weight bigint, max_ts_us bigint"
HISTOGRAM_DDL = "zone int, eta_s double, weight bigint"
CLOCK_DDL = "max_ts_us bigint"
TYPICAL_DDL = "time_bucket int, zone int, n bigint, avg_eta double, p90_eta double"
LABELS_DDL = ("batch_minute timestamp, zone int, clock_bucket int, n bigint, avg_eta double, p90_eta double, "
              "typ_n bigint, typ_avg double, typ_p90 double, avg_diff double, label string")


def minute_messages(records: DataFrame) -> DataFrame:
    """Topic records as state-function input with their arrival minute (minutes since 1970)."""
    lines = classify_lines(records)
    accepted = ~F.col("is_header") & F.col("reason").isNull()

    def given(value: Column, otherwise: int | None = None) -> Column:
        return F.when(accepted, value).otherwise(F.lit(otherwise))

    t, r, s = order_columns("event")
    return lines.select(
        given(F.col("ride_id"), NO_RIDE).cast("long").alias("ride_id"), given(F.col("msg_type") == "PKP", False).alias("is_pkp"),
        given(grid_zone("longitude", "latitude")).alias("zone"),
        given(F.when(F.col("msg_type") != "PKP", F.col("value_s"))).alias("eta_s"),
        given(t, 0).alias("o_t"), given(r, 0).alias("o_r"), given(s, 0).alias("o_s"),
        given(F.unix_micros("ts"), 0).alias("ts_us"),
        F.floor(F.unix_micros("arrival_ts") / F.lit(60_000_000)).cast("long").alias("minute"))


def fold_minutes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Fold one ride's new messages minute by minute; emit what changed in each, and the newest message time."""
    rows, now = [], tuple(state.get) if state.exists else EMPTY
    before = now
    for minute, messages in pd.concat(list(batches)).groupby("minute", sort=True):
        if key[0] == NO_RIDE:
            rows.append((minute, None, None, 0, None))
            continue
        old, now = resolve(now), merge(now, messages)
        new = resolve(now)
        if old != new:
            rows += [(minute, *ride, weight, None) for ride, weight in ((old, -1), (new, 1)) if ride is not None]
        rows.append((minute, None, None, 0, int(messages["ts_us"].max())))
    if now != before:
        state.update(now)
    yield pd.DataFrame(rows, columns=["minute", "zone", "eta_s", "weight", "max_ts_us"]).astype(
        {"zone": "Int32", "eta_s": "float64", "max_ts_us": "Int64"})


def publish_typical_day(typical: DataFrame, root: str, in_force_from: datetime) -> None:
    """Store a typical day that the comparison under ``root`` uses from a UTC time on, in place of older ones."""
    write_batch(typical, root, "typical", int(in_force_from.replace(tzinfo=timezone.utc).timestamp()))


def _typical_days(spark: SparkSession, root: str, first: int, last: int) -> tuple[DataFrame, list[int]]:
    """The typical days in force between two minutes, and from when each is."""
    starts = [at for at in batch_ids(spark, root, "typical") if at <= last * 60]
    starts = [at for at, until in zip(starts, [*starts[1:], None]) if until is None or until > first * 60]
    days = spark.createDataFrame([], TYPICAL_DDL + ", in_force bigint")
    for at in starts:
        day = spark.read.schema(TYPICAL_DDL).parquet(batch_path(root, "typical", at))
        days = days.unionByName(day.withColumn("in_force", F.lit(at).cast("long")))
    return days, starts


@dataclass
class ComparisonSink:
    """``foreachBatch`` writer of the labels; a retried batch overwrites its own outputs."""

    root: str

    def __call__(self, changes: DataFrame, batch_id: int) -> None:
        spark, root = changes.sparkSession, self.root
        written = spark.read.schema(CHANGES_DDL).parquet(write_batch(changes, root, "minute_changes", batch_id))
        # Only minutes with records count, so a gap in the stream costs nothing.
        minutes = written.groupBy("minute").agg(F.max("max_ts_us").alias("newest")) \
            .withColumn("i", F.row_number().over(Window.orderBy("minute")))
        n, first, last = minutes.agg(F.count("*"), F.min("minute"), F.max("minute")).first()
        if not n:
            return

        # A ride without a number as its ETA comes back from the state function with a null.
        parts = written.where("weight != 0").join(minutes, "minute").select(
            "i", "zone", F.coalesce("eta_s", F.lit(float("nan"))).alias("eta_s"), "weight")
        before = previous_batch(spark, root, "zone_etas", batch_id)
        if before:
            parts = parts.unionByName(spark.read.schema(HISTOGRAM_DDL).parquet(before).withColumn("i", F.lit(1)))
        in_order = Window.partitionBy("zone", "eta_s").orderBy("i")
        levels = parts.groupBy("zone", "eta_s", "i").agg(F.sum("weight").alias("weight")).select(
            "zone", "eta_s", F.sum("weight").over(in_order).alias("weight"), "i",
            F.coalesce(F.lead("i").over(in_order), F.lit(n + 1)).alias("until")).where("weight != 0")
        write_batch(levels.where(F.col("until") == n + 1).select("zone", "eta_s", "weight"), root, "zone_etas", batch_id)

        seen = previous_batch(spark, root, "newest_time", batch_id)
        seen = spark.read.schema(CLOCK_DDL).parquet(seen).first() if seen else None
        newest = F.greatest(F.max("newest").over(Window.orderBy("i")), F.lit(seen and seen[0]).cast("long"))
        clock = minutes.select("i", "minute", newest.alias("max_ts_us"))
        write_batch(clock.agg(F.max("max_ts_us").alias("max_ts_us")), root, "newest_time", batch_id)

        each = levels.where("zone IS NOT NULL").withColumn("i", F.explode(F.sequence("i", F.col("until") - 1)))
        typical, starts = _typical_days(spark, root, first, last)
        in_force = F.array_max(F.array(F.lit(None).cast("long"), *(
            F.when(F.col("minute") * 60 >= at, F.lit(at).cast("long")) for at in starts)))
        current = (eta_stats(each, ["i", "zone"], weight="weight").join(clock.where("max_ts_us IS NOT NULL"), "i")
                   .withColumn("time_bucket", minute_of_day(F.timestamp_micros("max_ts_us")))
                   .withColumn("in_force", in_force))
        labels = compare_to_typical(current, typical, ["minute", "in_force", *CELL_KEYS], on=("in_force", *CELL_KEYS))
        write_batch(labels.select(
            F.timestamp_seconds(F.col("minute") * 60).alias("batch_minute"), "zone", F.col("time_bucket").alias("clock_bucket"),
            F.col("cur_n").alias("n"), F.col("cur_avg").alias("avg_eta"), F.col("cur_p90").alias("p90_eta"),
            "typ_n", "typ_avg", "typ_p90", "avg_diff", "label"), root, "labels", batch_id)


def start_comparison(records: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Start comparing the topic's ``records`` with the typical days published under ``root``.

    Restarted with the same ``root``, it goes on where it stopped.
    """
    rows = minute_messages(records).select(*INPUT_COLUMNS, "minute")
    changes = (rows.mapInArrow(newest_messages, rows.schema).groupBy("ride_id")
               .applyInPandasWithState(fold_minutes, CHANGES_DDL, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout))
    return (changes.writeStream.foreachBatch(ComparisonSink(root))
            .option("checkpointLocation", f"{root}/checkpoints/comparison")
            .trigger(**(trigger or {"processingTime": "1 minute"})).start())


def service_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every published label; a minute whose records came in two batches counts as the later one left it."""
    if latest_batch(spark, root, "labels") is None:
        return spark.createDataFrame([], LABELS_DDL)
    rows = spark.read.schema(LABELS_DDL + ", batch bigint").parquet(f"{root}/labels")
    newest = rows.groupBy("batch_minute").agg(F.max("batch").alias("batch"))
    return rows.join(newest, ["batch_minute", "batch"]).drop("batch")
