"""Live-view jobs over the message topic, run to the end of the available records.

The stream jobs run the production streaming query with an ``availableNow``
trigger, so they process every available record in micro-batches, store
state and outputs below the shared folder, stop, and return what the job
published last.  The others replay the topic in batch form.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ridewait.jobs.common import archive, feed, table_path
from ridewait.jobs.archive import typical_day_table
from ridewait.plans import feed as feed_plan
from ridewait.plans import topic_replay
from ridewait.plans.history import compare_to_typical
from ridewait.functions.timebuckets import utc_time
from ridewait.plans.typical import typical_day_from_archive
from ridewait.session import run_dir, use_utc
from ridewait.sinks.serving import KeyValueClient
from ridewait.sources.tables import one_file_glob, read_archive_stream, read_feed, read_feed_stream
from ridewait.streaming import comparison, live
from ridewait.streaming.known import after_known_rides, known_rides, ranked_by_source

AVAILABLE_NOW = {"availableNow": True}


def run_live_view(spark: SparkSession, feed_path: str, root: str, order: str = "event",
                  approx: bool = False, max_files_per_trigger: int | None = None,
                  compact_every: int | None = 100,
                  state_partitions: int | None = None,
                  client_factory: Callable[[], KeyValueClient] | None = None) -> str:
    """Run the live view over the records under ``feed_path`` until caught up.

    Running it again with the same ``root`` resumes from the checkpoint and
    processes only records that arrived since.
    """
    use_utc(spark)
    records = read_feed_stream(spark, feed_path, max_files_per_trigger)
    queries = live.start_live_view(live.feed_messages(records, order), root, AVAILABLE_NOW,
                                   approx=approx, records=records, compact_every=compact_every, state_partitions=state_partitions,
                                   client_factory=client_factory)
    live.run_until_caught_up(queries)
    return root


def _run(spark: SparkSession, data_dir: str, order: str = "event", approx: bool = False) -> str:
    path = one_file_glob(table_path(data_dir, "feed_records"))
    return run_live_view(spark, path, run_dir(spark, f"live_{order}"), order, approx,
                         state_partitions=state_partitions(spark))


def state_partitions(spark: SparkSession) -> int:
    """State partitions of a new live view: one per core of the cluster."""
    return spark.sparkContext.defaultParallelism


def live_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-zone count, mean and p90 of outstanding rides' ETAs after the whole topic (event order)."""
    return live.live_stats(spark, _run(spark, data_dir))


def live_view_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live view folded in arrival order: a late update after a pickup revives the ride."""
    return live.live_stats(spark, _run(spark, data_dir, order="arrival"))


def live_view_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live view with a bounded-memory approximate p90."""
    return live.live_stats(spark, _run(spark, data_dir, approx=True))


def stream_ride_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every outstanding ride the live job keeps after the whole topic, zone possibly null."""
    return live.ride_state(spark, _run(spark, data_dir))


def serving_current_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving record ``current`` the live job leaves: zone -> 'n,avg,p90'."""
    return live.serving_current(spark, _run(spark, data_dir))


def live_clock_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live job's clock after the whole topic: newest message time and its minute."""
    return live.clock(spark, _run(spark, data_dir))


def clock_channel_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clock value the live job published, one per micro-batch, in order."""
    return live.clock_channel(spark, _run(spark, data_dir))


def live_view_over_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live job fed with the archive read as a stream."""
    use_utc(spark)
    root = run_dir(spark, "live_archive")
    rows = read_archive_stream(spark, one_file_glob(table_path(data_dir, "ride_log")))
    live.run_until_caught_up(live.start_live_view(live.archive_messages(rows), root, AVAILABLE_NOW,
                                                  state_partitions=state_partitions(spark)))
    return live.live_stats(spark, root)


def start_from_archive(spark: SparkSession, archive_rows: DataFrame, feed_path: str, start: datetime, root: str,
                       max_files_per_trigger: int | None = None) -> str:
    """Run a live view over the records that arrived from ``start`` on, with all rides known before.

    Rides are known from the archive and from earlier records.  Running it
    again with the same ``root`` goes on from the checkpoint.
    """
    use_utc(spark)
    arrived = F.col("arrival_ts") >= utc_time(start)
    earlier = live.feed_messages(read_feed(spark, feed_path).where(~arrived))
    known = known_rides(ranked_by_source(live.archive_messages(archive_rows), 0)
                        .unionByName(ranked_by_source(earlier, 1)))
    later = live.feed_messages(read_feed_stream(spark, feed_path, max_files_per_trigger).where(arrived))
    messages = after_known_rides(ranked_by_source(later, 1), known, root)
    live.run_until_caught_up(live.start_live_view(messages, root, AVAILABLE_NOW,
                                                  state_partitions=state_partitions(spark)))
    return root


def live_view_from_archive_job(spark: SparkSession, data_dir: str,
                               start: datetime = datetime(2025, 3, 10, 12)) -> DataFrame:
    """The live view started at noon with the rides that wait according to the archive."""
    path = one_file_glob(table_path(data_dir, "feed_records"))
    root = start_from_archive(spark, archive(spark, data_dir), path, start, run_dir(spark, "live_from_archive"))
    return live.live_stats(spark, root)


# --- the live view against the typical day ------------------------------------

def _comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _run(spark, data_dir)
    clock = live.clock(spark, root).first()
    current = live.live_stats(spark, root)
    if clock is None:
        current = current.withColumn("time_bucket", F.lit(None).cast("int"))
    else:
        current = current.withColumn("time_bucket", F.lit(clock.time_bucket).cast("int"))
    typical = typical_day_table(spark, data_dir)
    return compare_to_typical(current, typical, ["zone", "time_bucket"]).select(
        "zone", "time_bucket", "cur_n", "cur_avg", "cur_p90", "typ_n", "typ_avg", "typ_p90",
        "avg_diff", "p90_diff", "label")


def service_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live view against the typical day at the live clock's minute, labelled per zone."""
    return _comparison(spark, data_dir)


def live_comparison_job(spark: SparkSession, data_dir: str, known_until: datetime = datetime(2025, 3, 9),
                        rebuilt_at: datetime = datetime(2025, 3, 10, 12)) -> DataFrame:
    """Every zone against the typical day after each minute of the topic.

    The stream starts with the typical day of the archive before ``known_until``;
    the one of the whole archive takes its place at ``rebuilt_at``.
    """
    root, rows = run_dir(spark, "live_comparison"), archive(spark, data_dir)
    earlier = rows.where(F.col("ts") < F.lit(known_until.isoformat(" ")).cast("timestamp"))
    comparison.publish_typical_day(typical_day_from_archive(earlier), root, datetime(1970, 1, 1))
    comparison.publish_typical_day(typical_day_from_archive(rows), root, rebuilt_at)
    records = read_feed_stream(spark, one_file_glob(table_path(data_dir, "feed_records")))
    query = live.with_partitions(spark, state_partitions(spark),
                                 lambda: comparison.start_comparison(records, root, AVAILABLE_NOW))
    live.run_until_caught_up([query])
    return comparison.service_labels(spark, root)


def underserved_zones_now(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` zones where live waits most exceed the typical day now."""
    order = [F.desc("avg_diff"), F.asc("zone")]
    worse = _comparison(spark, data_dir).where(F.col("label") == "worse").orderBy(*order).limit(k)
    return worse.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                        "zone", "avg_diff", "cur_avg", "typ_avg")


def typical_at_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typical-day cells at the live clock's minute: the baseline the front end reads."""
    clock = live.clock(spark, _run(spark, data_dir)).first()
    typical = typical_day_table(spark, data_dir)
    if clock is None:
        return typical.limit(0)
    return typical.where(F.col("time_bucket") == F.lit(clock.time_bucket))


# --- batch replays of the topic --------------------------------------------------

def live_view_minute_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live statistics after each one-minute batch of the topic, by arrival minute."""
    records = feed(spark, data_dir)
    return topic_replay.minute_snapshots(records, feed_plan.parsed_records(records))


def order_mode_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides whose final state differs between event order and arrival order."""
    return topic_replay.order_disagreements(feed_plan.parsed_records(feed(spark, data_dir)))
