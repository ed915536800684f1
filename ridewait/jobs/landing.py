"""Jobs that move messages between the topic and files: publish, land, export."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from ridewait.jobs.common import archive, table_path
from ridewait.operators.validate import ARCHIVE_COLUMNS, once_each
from ridewait.plans.typical import typical_day_from_archive
from ridewait.session import run_dir, use_utc
from ridewait.sinks.topic import publish_to_folder, topic_records
from ridewait.sources.tables import one_file_glob, read_feed_stream
from ridewait.streaming.landing import hour_slice, read_hourly_archive, start_hourly_archive

# The day of the live topic, read back whole from the landed archive.
LANDED_DAY = datetime(2025, 3, 10, 0, 0, 0)
LANDED_DAY_END = datetime(2025, 3, 11, 0, 0, 0)
# The two hours read back from the landed archive by default.
SLICE_START = datetime(2025, 3, 10, 7, 0, 0)
SLICE_END = datetime(2025, 3, 10, 9, 0, 0)


def publish_replay_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive onto a topic: every well-typed, timed message once."""
    rows = archive(spark, data_dir)
    messages = once_each(rows.where(F.col("msg_type").isin("REQ", "ETA", "PKP") & F.col("ts").isNotNull())
                         .select(*ARCHIVE_COLUMNS))
    path = f"{run_dir(spark, 'publish')}/topic"
    publish_to_folder(topic_records(messages), path)
    return spark.read.parquet(path)


def land_hourly(spark: SparkSession, feed_path: str, root: str) -> str:
    """Run the hourly landing over the records under ``feed_path`` until caught up."""
    use_utc(spark)
    query = start_hourly_archive(read_feed_stream(spark, feed_path), root, {"availableNow": True})
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return root


def hourly_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic as hour-partitioned typed messages and return the landed archive."""
    root = land_hourly(spark, one_file_glob(table_path(data_dir, "feed_records")), run_dir(spark, "hourly"))
    return read_hourly_archive(spark, root)


def typical_day_from_hourly_archive(spark: SparkSession, data_dir: str, start: datetime = LANDED_DAY,
                                    end: datetime = LANDED_DAY_END) -> DataFrame:
    """Land the topic hourly, then build the typical day of the hours in [start, end).

    Only the hour folders of the range are read.
    """
    root = land_hourly(spark, one_file_glob(table_path(data_dir, "feed_records")), run_dir(spark, "hourly"))
    landed = hour_slice(read_hourly_archive(spark, root), start, end)
    return typical_day_from_archive(landed)


def archive_hour_slice(spark: SparkSession, data_dir: str, start: datetime = SLICE_START,
                       end: datetime = SLICE_END) -> DataFrame:
    """Land the topic hourly, then read back [start, end) touching only those hours' folders."""
    root = land_hourly(spark, one_file_glob(table_path(data_dir, "feed_records")), run_dir(spark, "hourly"))
    return hour_slice(read_hourly_archive(spark, root), start, end)
