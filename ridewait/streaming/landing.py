"""Land the live topic as an hourly partitioned archive of typed messages.

Accepted lines are written below ``<root>/messages`` partitioned by
``year/month/day/hour`` of the message time, then by ``batch_id``, with rows
sorted by time within each file (a busy hour is split over several files).  A retried micro-batch rewrites exactly its
own ``batch_id`` folders (dynamic partition overwrite), so it never
duplicates rows.  The streaming checkpoint holds the source position, so a
restarted job resumes where it stopped.

Re-sent copies of a line carry the same message time, so they land in the
same hour.  Each batch keeps one row per text and drops texts that earlier
batches already stored in the hours it touches, found by reading only those
hour partitions.  This is exact without a streaming state that would grow
with every message ever seen.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ridewait.functions.timebuckets import utc_time
from ridewait.operators.lines import MESSAGE_COLUMNS, classify_lines
from ridewait.sinks.snapshots import fs_path

HOUR_COLUMNS = ("year", "month", "day", "hour")
# Read with a schema, so an archive without files yet is an empty one.
STORED_DDL = ("seq BIGINT, ride_id BIGINT, ts TIMESTAMP, longitude DOUBLE, latitude DOUBLE, value_s DOUBLE, "
              "msg_type STRING, line_key STRING, year INT, month INT, day INT, hour INT, batch_id BIGINT")


def landed_rows(records: DataFrame) -> DataFrame:
    """Accepted lines as typed messages with their hour and a text key."""
    classified = classify_lines(records)
    ok = classified.where(~F.col("is_header") & F.col("reason").isNull())
    return ok.select(*MESSAGE_COLUMNS,
                     F.year("ts").alias("year"), F.month("ts").alias("month"),
                     F.dayofmonth("ts").alias("day"), F.hour("ts").alias("hour"),
                     F.md5(F.col("_text")).alias("line_key"))


@dataclass
class HourlyArchiveWriter:
    """``foreachBatch`` writer of the hourly archive."""

    root: str

    @property
    def messages(self) -> str:
        return f"{self.root}/messages"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.dropDuplicates(["line_key"])
        hours = [tuple(r) for r in rows.select(*HOUR_COLUMNS).distinct().collect()]
        if not hours:
            return
        jpath, fs = fs_path(spark, self.messages)
        if fs.exists(jpath):
            in_hours = reduce(lambda a, b: a | b, [
                reduce(lambda x, y: x & y, [F.col(c) == v for c, v in zip(HOUR_COLUMNS, h)]) for h in hours])
            stored = (spark.read.schema(STORED_DDL).parquet(self.messages)
                      .where(in_hours & (F.col("batch_id") != batch_id)).select("line_key"))
            rows = rows.join(stored, on="line_key", how="left_anti")
        # Range partitioning on (hour, time) splits a busy hour over several
        # tasks; each task's rows are in time order, so every file is too.
        (rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .repartitionByRange(*HOUR_COLUMNS, "ts")
         .sortWithinPartitions(*HOUR_COLUMNS, "ts")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*HOUR_COLUMNS, "batch_id").parquet(self.messages))


def start_hourly_archive(records: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the landing query; one-minute micro-batches by default."""
    trigger = trigger or {"processingTime": "1 minute"}
    return (landed_rows(records).writeStream
            .foreachBatch(HourlyArchiveWriter(root))
            .option("checkpointLocation", f"{root}/checkpoints/landing")
            .trigger(**trigger).start())


def read_hourly_archive(spark: SparkSession, root: str) -> DataFrame:
    """The landed archive; filters on year, month, day and hour prune folders."""
    messages = f"{root}/messages"
    jpath, fs = fs_path(spark, messages)
    landed = (spark.read.schema(STORED_DDL).parquet(messages) if fs.exists(jpath)
              else spark.createDataFrame([], STORED_DDL))
    return (landed
            .select(*MESSAGE_COLUMNS, *[F.col(c).cast("int").alias(c) for c in HOUR_COLUMNS]))


def hour_slice(archive: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Rows with ``start <= ts < end``, reading only the hour folders in between."""
    hours, t = [], start.replace(minute=0, second=0, microsecond=0)
    while t < end:
        hours.append(t)
        t += timedelta(hours=1)
    if not hours:
        return archive.limit(0)
    keep = reduce(lambda a, b: a | b, [
        (F.col("year") == h.year) & (F.col("month") == h.month) & (F.col("day") == h.day)
        & (F.col("hour") == h.hour) for h in hours])
    return archive.where(keep & (F.col("ts") >= utc_time(start)) & (F.col("ts") < utc_time(end)))
