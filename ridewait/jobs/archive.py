"""Batch jobs over the landed message archive (``ride_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ridewait.config import SERVICE_GRID
from ridewait.functions.grid import grid_zone
from ridewait.functions.timebuckets import second_of_day, time_bucket
from ridewait.jobs.common import archive
from ridewait.operators.backfill import backfill_samples as expand_samples
from ridewait.operators.stats import eta_stats
from ridewait.operators.validate import (
    clean_messages, rejected_messages, repeated_rows, valid_messages,
)
from ridewait.plans import history, profile
from ridewait.plans.incremental import build_typical_day, read_uncounted_pickups
from ridewait.plans.typical import (
    PICKUP_COLUMNS, archive_pickups, bucket_pickups, serving_hashes, typical_day_from_archive, typical_week,
)
from ridewait.session import table_root
from ridewait.sinks.snapshots import write_snapshot

# The instant and day the archive replays default to (inside the archive's week).
AS_OF = "2025-03-05 12:00:00"
REPLAY_DAY = "2025-03-05 00:00:00"
# The archive's full week, for per-minute counts of waiting riders.
WEEK_START = "2025-03-03 00:00:00"
WEEK_MINUTES = 7 * 1440


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages with their zone; copies are kept (the folds ignore them)."""
    rows = archive(spark, data_dir)
    return (rows.where(F.col("msg_type").isin("REQ", "ETA", "PKP") & F.col("ts").isNotNull()
                       & F.col("value_s").isNotNull())
            .withColumn("zone", grid_zone("longitude", "latitude")))


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_messages(archive(spark, data_dir))


# --- typical day -------------------------------------------------------------

def typical_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typical day, store it and its serving hashes, return the table.

    The pickups are read and de-duplicated once and stored with the typical day
    (see :mod:`ridewait.plans.incremental`), so later days can be folded in.
    Pickups whose wait gives no number of samples become the newest snapshot of
    ``typical_day_rejects``, the hashes that of ``typical_day_serving``.
    """
    root = table_root(spark, "typical_day")
    pickups = archive_pickups(archive(spark, data_dir), PICKUP_COLUMNS)
    stored = build_typical_day(spark, pickups.withColumn("pickup_key", F.col("seq").cast("string")), root)
    write_snapshot(serving_hashes(stored), table_root(spark, "typical_day_serving"))
    write_snapshot(read_uncounted_pickups(spark, root), table_root(spark, "typical_day_rejects"))
    return stored


def typical_day_table(spark: SparkSession, data_dir: str, period_s: int = 60, grid_size: int = 20,
                      approx: bool = False) -> DataFrame:
    """The typical day as a lazy plan, without storing it."""
    grid = SERVICE_GRID.with_size(grid_size)
    return typical_day_from_archive(archive(spark, data_dir), period_s, grid, approx)


def typical_day_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typical day per ISO weekday (1 = Monday): rush hours of workdays and weekends apart."""
    return typical_week(archive_pickups(archive(spark, data_dir), PICKUP_COLUMNS))


def typical_day_quarter_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typical day in 15-minute buckets (96 per day) instead of minutes."""
    return typical_day_table(spark, data_dir, period_s=900)


def typical_day_second_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typical day in one-second buckets: every second a rider waited is a sample."""
    return typical_day_table(spark, data_dir, period_s=1)


def typical_day_fine_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typical day on a 40 x 40 grid over the same service box."""
    return typical_day_table(spark, data_dir, grid_size=40)


def typical_day_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical day with a mergeable quantile sketch (rank error well under 1%)."""
    return typical_day_table(spark, data_dir, approx=True)


def serving_typical_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typical day shaped for the serving store: one zone -> 'n,avg,p90' hash per minute, key 60b-<minute>."""
    return serving_hashes(typical_day_table(spark, data_dir))


def serving_quarter_hour_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving hashes of the 15-minute typical day, keys 900b-<bucket>."""
    return serving_hashes(typical_day_table(spark, data_dir, period_s=900), period_s=900)


def busiest_typical_cells(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` typical-day cells with the most waiting riders, ties to the earlier minute and smaller zone."""
    order = [F.desc("n"), F.asc("time_bucket"), F.asc("zone")]
    top = typical_day_table(spark, data_dir).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "time_bucket", "zone", "n", "avg_eta", "p90_eta")


def pickup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pickups of the archive, once each: they carry every ride's true total wait."""
    return archive_pickups(archive(spark, data_dir))


def bucketed_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-grid pickups with their minute of day, zone and total wait."""
    return bucket_pickups(archive_pickups(archive(spark, data_dir)))


def backfill_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One remaining-wait sample per pickup and whole minute the rider waited before it."""
    samples = expand_samples(bucketed_pickups(spark, data_dir))
    return samples.select("seq", F.col("d").cast("int").alias("d"), "time_bucket", "zone", "eta_s")


def zone_wait_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and zone: pickups and the mean and p90 of their total waits.

    Shows whether service in a zone improves or worsens from day to day.
    """
    pickups = archive_pickups(archive(spark, data_dir), ("seq", "ts", "longitude", "latitude", "value_s"))
    days = bucket_pickups(pickups, keep=("seq", "ts")).withColumn("day", F.to_date("ts"))
    return eta_stats(days, ["day", "zone"], eta="wait_s").withColumnRenamed("n", "pickups") \
        .withColumnRenamed("avg_eta", "avg_wait").withColumnRenamed("p90_eta", "p90_wait")


def pickup_wait_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per zone and whole minute of total wait."""
    pickups = bucketed_pickups(spark, data_dir)
    return (pickups.groupBy("zone", F.floor(F.col("wait_s") / 60.0).cast("bigint").alias("wait_minute"))
            .agg(F.count(F.lit(1)).alias("pickups")))


# --- validation and profiles --------------------------------------------------

def clean_log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, de-duplicated messages; the job stores them and their rejects."""
    rows = archive(spark, data_dir)
    write_snapshot(rejected_messages(rows), table_root(spark, "archive_rejects"))
    table = write_snapshot(clean_messages(rows), table_root(spark, "clean_messages"))
    return spark.read.parquet(table)


def rejected_log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid archive rows, once per seq, with the first check they failed."""
    return rejected_messages(archive(spark, data_dir))


def repeated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages landed more than once, with their number of copies."""
    return repeated_rows(archive(spark, data_dir))


def message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct messages per stored message type, invalid types included."""
    return profile.message_counts(archive(spark, data_dir))


def modal_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seconds that carry the most valid messages, all ties."""
    return profile.modal_timestamps(valid_messages(archive(spark, data_dir), columns=("seq", "ts")))


def busiest_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 seconds with the most valid messages: the replay-rate profile."""
    return profile.busiest_seconds(valid_messages(archive(spark, data_dir), columns=("seq", "ts")))


def log_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five valid messages in log order, for a quick look."""
    return profile.log_head(valid_messages(archive(spark, data_dir)))


def log_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of landing sequence numbers that never arrived (message loss)."""
    return profile.sequence_gaps(archive(spark, data_dir))


def message_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grid zone of every distinct point in the archive, null and NaN included."""
    points = archive(spark, data_dir).select("longitude", "latitude").distinct()
    return points.withColumn("zone", grid_zone("longitude", "latitude"))


def message_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute and second of day of every distinct message time."""
    times = archive(spark, data_dir).select("ts").where(F.col("ts").isNotNull()).distinct()
    return times.select("ts", time_bucket("ts", 60).alias("time_bucket"),
                        second_of_day("ts").alias("second_bucket"))


def hourly_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages per calendar hour and type, the grain of the hourly landing."""
    return profile.hourly_message_counts(
        valid_messages(archive(spark, data_dir), columns=("seq", "ts", "msg_type")))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    # Copies need no removal here: the result groups by message, and a
    # repeated pickup does not change the smallest pickup seq.
    """Requests and updates that landed after a pickup of their ride although sent before it."""
    rows = archive(spark, data_dir).where(F.col("msg_type").isin("REQ", "ETA", "PKP")
                                          & F.col("ts").isNotNull() & F.col("value_s").isNotNull())
    return profile.late_messages(rows.select("seq", "ride_id", "ts", "msg_type"))


def runaway_rides(spark: SparkSession, data_dir: str, min_messages: int = 900) -> DataFrame:
    """Rides with more messages than any real wait explains, such as a car stuck sending updates."""
    msgs = valid_messages(archive(spark, data_dir), columns=("seq", "ride_id", "ts", "msg_type"))
    return profile.runaway_rides(msgs, min_messages)


def ride_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ride: messages of each type, time span, and whether the pickup's wait matches the request."""
    msgs = valid_messages(archive(spark, data_dir),
                          columns=("seq", "ride_id", "ts", "msg_type", "value_s"))
    return profile.ride_integrity(msgs)


# --- replaying the archive over time -----------------------------------------

def ride_state_at(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Every ride outstanding at ``as_of``, with its zone and newest ETA, replayed from the archive."""
    return history.ride_state_at(_messages(spark, data_dir), as_of)


def zone_stats_at(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per-zone count, mean and p90 of the ETAs of rides outstanding at ``as_of``."""
    return history.zone_stats(ride_state_at(spark, data_dir, as_of))


def outstanding_statistics(spark: SparkSession, data_dir: str, start: str, n_minutes: int) -> DataFrame:
    """Per-zone statistics of outstanding rides at the end of each of ``n_minutes`` minutes."""
    return history.zone_stats_by_minute(_messages(spark, data_dir), start, n_minutes)


def zone_stats_by_minute(spark: SparkSession, data_dir: str, day: str = REPLAY_DAY) -> DataFrame:
    """Per-zone statistics of outstanding rides at the end of every minute of ``day``."""
    return outstanding_statistics(spark, data_dir, day, 1440)


def outstanding_rides_by_minute(spark: SparkSession, data_dir: str, start: str = WEEK_START,
                                n_minutes: int = WEEK_MINUTES) -> DataFrame:
    """Riders waiting per zone at the start of every minute of the week, from request and pickup times."""
    return history.outstanding_by_minute(_messages(spark, data_dir), start, n_minutes)


def service_deviation_by_minute(spark: SparkSession, data_dir: str, day: str = REPLAY_DAY) -> DataFrame:
    """Each minute of ``day`` per zone against the typical day: differences and a better/worse label."""
    return history.service_deviation_by_minute(zone_stats_by_minute(spark, data_dir, day),
                                               typical_day_table(spark, data_dir))
