"""Jobs that judge the service: where riders wait too long, and how far forecasts and delays are off."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ridewait.jobs import archive as archive_jobs
from ridewait.jobs.common import archive, feed, table_path
from ridewait.jobs.feed import typical_day_from_feed_lines
from ridewait.jobs.live import run_live_view, state_partitions
from ridewait.operators.validate import clean_messages
from ridewait.plans import daily, service
from ridewait.plans.typical import PICKUP_COLUMNS, archive_pickups, serving_hashes
from ridewait.session import run_dir, use_utc
from ridewait.sinks.folder_store import FolderStore, stored_statistics
from ridewait.sinks.serving import delete_stale, write_hashes
from ridewait.sources.tables import one_file_glob, read_archive


def underserved_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of minutes of the archived week in which a zone's riders waited longer than is typical."""
    week = archive_jobs.outstanding_statistics(spark, data_dir, archive_jobs.WEEK_START, archive_jobs.WEEK_MINUTES)
    return service.underserved_episodes(week, archive_jobs.typical_day_table(spark, data_dir))


def typical_day_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the typical day of all other days predicts each day's waits, per zone."""
    return service.typical_day_backtest(archive_pickups(archive(spark, data_dir), PICKUP_COLUMNS))


def rolling_typical_day_job(spark: SparkSession, data_dir: str, first: date = date(2025, 3, 4),
                            last: date = date(2025, 3, 10), days: int = 3) -> DataFrame:
    """For each day the typical day of the ``days`` dates before it, merged from stored summaries of single dates."""
    root = run_dir(spark, "daily_summaries")
    daily.store_days(archive_pickups(archive(spark, data_dir), PICKUP_COLUMNS), root)
    return daily.rolling_typical_day(daily.read_days(spark, root), first, last, days)


def eta_accuracy_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far ETA updates were from the wait that remained, per zone and hour."""
    use_utc(spark)
    return service.eta_accuracy(clean_messages(read_archive(spark, table_path(data_dir, "gps_ride_log"))))


def live_view_batch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay from a record's arrival to the statistics that include it, per micro-batch."""
    return service.batch_latency(feed(spark, data_dir), spark.read.parquet(table_path(data_dir, "live_batches")))


def serving_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the typical day and the live view to a key-value store and return what it then holds.

    The store first holds the typical day of the topic's lines; the one of the
    archive replaces it.  The store is a shared folder here; a service passes
    the client of its own store to the same writers.
    """
    root = run_dir(spark, "serving_store")
    client = partial(FolderStore, f"{root}/store")
    serving_hashes(typical_day_from_feed_lines(spark, data_dir)).write.parquet(f"{root}/older")
    older = spark.read.parquet(f"{root}/older")
    write_hashes(older, client)
    hashes = serving_hashes(archive_jobs.typical_day_job(spark, data_dir))
    write_hashes(hashes, client)
    delete_stale(older, hashes, client)
    run_live_view(spark, one_file_glob(table_path(data_dir, "feed_records")), f"{root}/live",
                  state_partitions=state_partitions(spark), client_factory=client)
    return stored_statistics(spark, f"{root}/store")
