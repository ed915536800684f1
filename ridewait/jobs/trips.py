"""Jobs that build and use replay logs from the raw trip table (``taxi_trips``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ridewait.functions.waits import exponential_wait
from ridewait.jobs.common import trips
from ridewait.plans import replay
from ridewait.plans.history import zone_stats
from ridewait.plans.typical import bucket_pickups, typical_day
from ridewait.plans.feed import feed_pickups
from ridewait.session import run_dir
from ridewait.sources.tables import read_text_log
from ridewait.sinks.snapshots import write_snapshot
from ridewait.sinks.text import write_single_header_text

# The stand-in day the trips are replayed for, and the instant of its live check.
DAY_START = "2025-02-24 00:00:00"
DAY_END = "2025-02-25 00:00:00"
DAY_NOON = "2025-02-24 12:00:00"


def _rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay.ride_table(replay.trips_in_day(trips(spark, data_dir), DAY_START, DAY_END))


def trips_in_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips picked up strictly inside the stand-in day, renamed for the log builder."""
    day = replay.trips_in_day(trips(spark, data_dir), DAY_START, DAY_END)
    return day.select("medallion", "pickup_ts", "longitude", "latitude")


def trip_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible exponential wait for every trip with a pickup time."""
    rows = trips(spark, data_dir).where(F.col("pickup_datetime").isNotNull())
    return rows.select("medallion", F.col("pickup_datetime").alias("pickup_ts"),
                       exponential_wait(F.col("medallion"), F.col("pickup_datetime")).alias("wait_s"))


def ride_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides of the stand-in day numbered from 0 by request time."""
    return _rides(spark, data_dir)


def request_pickup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One request and one pickup event per ride, both with the full wait."""
    return replay.request_pickup_events(_rides(spark, data_dir))


def eta_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """ETA countdown updates every two seconds strictly between request and pickup."""
    return replay.eta_updates(_rides(spark, data_dir))


def _stored_log(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Build the day's log once and store it; later steps read the stored table.

    The CSV writer's global sort samples its input before writing, so the
    expanded log would otherwise be computed twice.
    """
    path = write_snapshot(replay.message_log(_rides(spark, data_dir)), f"{out}/log")
    return spark.read.parquet(path)


def replay_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the day's log and write it as CSV with one header; return the log."""
    out = run_dir(spark, "replay_log")
    log = _stored_log(spark, data_dir, out)
    write_single_header_text(replay.log_lines(log), replay.LOG_CSV_HEADER, f"{out}/csv")
    return log


def replay_log_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log as CSV text and read it back (header skipped)."""
    out = run_dir(spark, "replay_csv")
    write_single_header_text(replay.log_lines(_stored_log(spark, data_dir, out)), replay.LOG_CSV_HEADER,
                             f"{out}/csv")
    return read_log_csv(spark, f"{out}/csv")


def read_log_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a replay CSV: header lines (field 1 = ``ride_id``) are skipped."""
    lines = spark.read.text(path)
    body = lines.where(F.coalesce(F.get(F.split("value", ",", -1), 1) != "ride_id", F.lit(True)))
    parsed = body.select(F.from_csv("value", replay.LOG_DDL,
                                    {"timestampFormat": "yyyy-MM-dd HH:mm:ss"}).alias("m"))
    return parsed.select("m.*")


def typical_day_from_replay_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical day of the replay log after a round trip through its CSV text files.

    The log is written as text with a header, read back as raw lines, headers
    skipped and lines parsed as the batch job reads a landed text log.
    """
    out = run_dir(spark, "replay_text")
    path = f"{out}/csv"
    write_single_header_text(replay.log_lines(_stored_log(spark, data_dir, out)), replay.LOG_CSV_HEADER, path)
    return typical_day(bucket_pickups(feed_pickups(read_text_log(spark, path))))


def typical_day_from_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical day of the replay log, taken from its pickups (no updates built)."""
    return typical_day(bucket_pickups(replay.pickups_of_rides(_rides(spark, data_dir))))


def replay_zone_stats_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live statistics the replay log would show at noon of the stand-in day."""
    return zone_stats(replay.replay_state_at(_rides(spark, data_dir), DAY_NOON))
