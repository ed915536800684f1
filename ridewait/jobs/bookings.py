"""Jobs over booked rides (``bookings``), which carry the real request times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridewait.jobs.common import table_path
from ridewait.jobs.trips import DAY_END, DAY_START
from ridewait.plans import bookings, replay
from ridewait.session import run_dir, use_utc
from ridewait.sinks.snapshots import write_snapshot
from ridewait.sinks.text import write_single_header_text


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return use_utc(spark).read.parquet(table_path(data_dir, name))


def replay_log_from_bookings_job(spark: SparkSession, data_dir: str, start: str = DAY_START,
                                 end: str = DAY_END) -> DataFrame:
    """The message log of one day built from real request times, also written as CSV."""
    out = run_dir(spark, "bookings_log")
    rides = bookings.booked_rides(_table(spark, data_dir, "bookings"), start, end)
    log = spark.read.parquet(write_snapshot(replay.message_log(rides), f"{out}/log"))
    write_single_header_text(replay.log_lines(log), replay.LOG_CSV_HEADER, f"{out}/csv")
    return log


def true_wait_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long riders of each zone have to wait, also counting those who gave up."""
    return bookings.true_waits(_table(spark, data_dir, "bookings"))


def supply_gap_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where and when cabs stood free or riders waited."""
    return bookings.supply_gap(_table(spark, data_dir, "taxi_trips"), _table(spark, data_dir, "bookings"))
