"""Batch jobs over records of the message topic (``feed_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ridewait.jobs.archive import typical_day_job
from ridewait.jobs.common import feed
from ridewait.operators.lines import classify_lines, rejected_lines
from ridewait.plans import feed as plan
from ridewait.plans.incremental import fold_into_typical
from ridewait.plans.typical import bucket_pickups, typical_day
from ridewait.session import run_dir, table_root
from ridewait.sinks.snapshots import write_snapshot

JSON_SCHEMA = T.StructType([T.StructField(n, T.StringType())
                            for n in ("timestamp", "longitude", "latitude", "wait_time")])


def parse_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed messages of accepted records; rejects go to their own table."""
    records = feed(spark, data_dir)
    write_snapshot(rejected_lines(classify_lines(records), keep=plan.RECORD_KEYS),
                   f"{run_dir(spark, 'feed_rejects')}/rejects")
    return plan.parsed_records(records).drop("arrival_ts")


def rejected_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records that are neither messages nor headers, with the first check they failed."""
    return rejected_lines(classify_lines(feed(spark, data_dir)), keep=plan.RECORD_KEYS)


def normalised_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted topic messages keyed by ride, with zone and ETA (null on a pickup)."""
    return plan.normalised_messages(plan.parsed_records(feed(spark, data_dir)))


def feed_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the producer sent more than once, with copies and first arrival."""
    return plan.duplicate_lines(feed(spark, data_dir))


def feed_arrival_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: how far message times run backwards in arrival order."""
    return plan.arrival_disorder(feed(spark, data_dir))


def json_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted messages as JSON lines and return what was written."""
    path = f"{run_dir(spark, 'json_export')}/json"
    plan.json_export_rows(feed(spark, data_dir)).write.json(path)
    return spark.read.schema(JSON_SCHEMA).json(path)


def typical_day_from_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical day from the topic's text lines; broken lines go to a reject table."""
    records = feed(spark, data_dir)
    write_snapshot(rejected_lines(classify_lines(records), keep=plan.RECORD_KEYS),
                   f"{run_dir(spark, 'feed_typical')}/rejects")
    return typical_day(bucket_pickups(plan.feed_pickups(records)))


def typical_day_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the topic's day of pickups into the typical day that the archive job stored."""
    typical_day_job(spark, data_dir)
    return fold_into_typical(spark, plan.feed_pickups(feed(spark, data_dir)), table_root(spark, "typical_day"))
