"""Jobs that build their result from text files: hourly JSON archives and headerless event files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ridewait.functions.encode import type_rank
from ridewait.jobs.common import archive
from ridewait.jobs.trips import read_log_csv
from ridewait.operators.numbering import number_in_order
from ridewait.operators.validate import ARCHIVE_COLUMNS, valid_messages
from ridewait.plans.replay import LOG_COLUMNS, LOG_CSV_HEADER, log_lines
from ridewait.plans.typical import typical_day_from_archive
from ridewait.session import run_dir
from ridewait.sinks.text import write_ordered_text
from ridewait.sources.tables import read_archive_json

_EVENT_COLUMNS = "ride_id bigint, ts timestamp, longitude double, latitude double, value_s double"
_HOUR = ("year", "month", "day", "hour")


def write_hourly_json(messages: DataFrame, path: str) -> None:
    """Messages with a time as JSON lines in a folder for each hour, each file sorted by time.

    Rows are dealt by ranges of time, so a busy hour becomes several files.
    They are compressed: the member names alone take most of a plain line.
    """
    parts = {part: getattr(F, part)("ts") for part in ("year", "month", "hour")} | {"day": F.dayofmonth("ts")}
    (messages.where("ts IS NOT NULL").select(*ARCHIVE_COLUMNS).withColumns(parts)
     .repartitionByRange("ts", "seq").sortWithinPartitions(*_HOUR, "ts")
     .write.partitionBy(*_HOUR).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .json(path, compression="gzip"))


def json_archive_typical_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the archive as hourly JSON files and build the typical day from those files."""
    path = run_dir(spark, "json_archive")
    write_hourly_json(archive(spark, data_dir), path)
    return typical_day_from_archive(read_archive_json(spark, path).select(*ARCHIVE_COLUMNS))


def merge_event_files(spark: SparkSession, path: str) -> DataFrame:
    """The message log of headerless event files in the folders ``msg_type=REQ``, ``ETA`` and ``PKP``, numbered and in order."""
    events = (spark.read.schema(f"{_EVENT_COLUMNS}, msg_type string").option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
              .csv(path))
    order = [F.col("ts"), type_rank(F.col("msg_type")),
             *[F.col(name) for name in ("ride_id", "value_s", "longitude", "latitude")]]
    return number_in_order(events, "seq", F.date_trunc("minute", "ts"), order).select(*LOG_COLUMNS)


def merge_event_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the archive's messages into event files by type, merge those into one log and read its CSV back."""
    path = run_dir(spark, "event_files")
    (valid_messages(archive(spark, data_dir)).select("ride_id", "ts", "longitude", "latitude", "value_s", "msg_type")
     .write.partitionBy("msg_type").option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
     .csv(f"{path}/events", compression="gzip"))
    write_ordered_text(log_lines(merge_event_files(spark, f"{path}/events")), LOG_CSV_HEADER, f"{path}/log")
    return read_log_csv(spark, f"{path}/log")
