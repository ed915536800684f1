"""The live view: outstanding rides per zone, kept from the message stream.

One streaming query does the work:

    records -> parse (native expressions) -> per-ride state
            -> foreachBatch: change log, (zone, ETA) histogram, statistics,
               serving record ``current`` and clock

The per-ride state lives in the checkpointed state store, so a restart
resumes with every ride as it was (no record processed twice or skipped:
the source offsets are in the same checkpoint).  Only rides with new
messages are touched in a batch; their state changes arrive as +1/-1
weights.  The histogram of outstanding rides by zone and ETA is bounded by
zones x distinct ETAs, so each batch recomputes statistics for all zones,
quiet rides included, from a small table.

Rejected lines go to a quarantine table through a second, stateless query
with its own checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ridewait.functions.encode import encode_stats
from ridewait.functions.grid import grid_zone
from ridewait.functions.timebuckets import minute_of_day
from ridewait.operators.lines import accepted_messages, classify_lines
from ridewait.operators.stats import P90, eta_stat_columns
from ridewait.operators.validate import is_valid
from ridewait.sinks.batches import batch_ids, batch_path, latest_batch, previous_batch, write_batch
from ridewait.sinks.serving import KeyValueClient, publish_clock, write_hashes
from ridewait.streaming.state import CHANGE_SCHEMA, order_columns, track_rides

STATS_DDL = "zone int, n bigint, avg_eta double, p90_eta double"
CLOCK_DDL = "max_ts timestamp, time_bucket int, max_bucket int"
HISTOGRAM_DDL = "zone int, eta_s double, weight bigint"


def feed_messages(records: DataFrame, order: str = "event") -> DataFrame:
    """Accepted topic lines as state-function input, in the chosen order."""
    parsed = accepted_messages(classify_lines(records), keep=("topic_partition", "record_offset", "arrival_ts"))
    return _state_input(parsed, order)


def archive_messages(archive: DataFrame) -> DataFrame:
    """Valid archive rows as state-function input, in event order."""
    return _state_input(archive.where(is_valid()), "event")


def _state_input(messages: DataFrame, order: str) -> DataFrame:
    return messages.select(
        "ride_id", (F.col("msg_type") == "PKP").alias("is_pkp"), grid_zone("longitude", "latitude").alias("zone"),
        F.when(F.col("msg_type") != "PKP", F.col("value_s")).alias("eta_s"),
        *order_columns(order), F.unix_micros("ts").alias("ts_us"))


def rejected_records(records: DataFrame) -> DataFrame:
    """Topic records rejected by the line rule, with partition, offset and reason."""
    classified = classify_lines(records)
    return classified.where(F.col("reason").isNotNull()) \
        .select("topic_partition", "record_offset", "arrival_ts", "line", "reason")


def zone_histogram_stats(hist: DataFrame, approx: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Per-zone statistics from a histogram ``zone, eta_s, weight`` of outstanding rides."""
    known = hist.where(F.col("zone").isNotNull() & (F.col("weight") > 0))
    if not approx:
        return known.groupBy("zone").agg(*eta_stat_columns(weight="weight"))
    # A bounded-memory sketch: each (zone, ETA) weight expands to that many values.
    rides = known.withColumn("_one", F.explode(F.array_repeat(F.lit(1), F.col("weight").cast("int"))))
    return rides.groupBy("zone").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("eta_s").alias("avg_eta"),
        F.percentile_approx("eta_s", F.lit(P90), F.lit(accuracy)).cast("double").alias("p90_eta"))


def current_record(stats: DataFrame) -> DataFrame:
    """The serving record ``current``: zone -> ``n,avg,p90``; empty map when no zone."""
    entry = F.struct(F.col("zone").cast("string").alias("k"),
                     encode_stats(F.col("n"), F.col("avg_eta"), F.col("p90_eta")).alias("v"))
    return stats.agg(F.map_from_entries(F.collect_list(entry)).alias("fields")) \
        .select(F.lit("current").alias("key"), "fields")


def _with_nan(changes: DataFrame) -> DataFrame:
    """Restore ETAs that are no number: the state function hands them back as null, and every counted ride has an ETA."""
    return changes.withColumn("eta_s", F.coalesce("eta_s", F.lit(float("nan"))))


@dataclass
class LiveViewSink:
    """``foreachBatch`` writer of the live view; every output is per batch id."""

    root: str
    approx: bool = False
    # Fold the change log into one snapshot every this many batches, so
    # reading the ride state stays bounded by outstanding rides and recent
    # batches on an endless stream (None: never).
    compact_every: int | None = 100
    # Makes the client that gets the serving record and the clock of every
    # batch (None: they are only written to files).
    client_factory: Callable[[], KeyValueClient] | None = None

    def __call__(self, changes: DataFrame, batch_id: int) -> None:
        spark = changes.sparkSession
        root = self.root
        # The batch is computed once: every later step reads the written rows,
        # so the stateful fold never runs twice for one batch.
        written = spark.read.schema(CHANGE_SCHEMA).parquet(write_batch(changes, root, "changes", batch_id))
        deltas = _with_nan(written.where(F.col("weight") != 0))

        prev = previous_batch(spark, root, "histogram", batch_id)
        parts = deltas.groupBy("zone", "eta_s").agg(F.sum("weight").cast("bigint").alias("weight"))
        if prev:
            parts = parts.unionByName(spark.read.schema(HISTOGRAM_DDL).parquet(prev))
        hist = parts.groupBy("zone", "eta_s").agg(F.sum("weight").cast("bigint").alias("weight")) \
            .where(F.col("weight") != 0)
        hist_path = write_batch(hist, root, "histogram", batch_id)

        stats_path = write_batch(zone_histogram_stats(spark.read.schema(HISTOGRAM_DDL).parquet(hist_path),
                                                      self.approx), root, "stats", batch_id)
        serving_path = write_batch(current_record(spark.read.schema(STATS_DDL).parquet(stats_path)),
                                   root, "serving", batch_id)

        seen = written.agg(F.timestamp_micros(F.max("max_ts_us")).alias("max_ts"),
                           F.max("max_bucket").alias("max_bucket"))
        prev_clock = previous_batch(spark, root, "clock", batch_id)
        if prev_clock:
            seen = seen.unionByName(spark.read.schema(CLOCK_DDL).parquet(prev_clock).select("max_ts", "max_bucket"))
        clock = seen.agg(F.max("max_ts").alias("max_ts"), F.max("max_bucket").alias("max_bucket")) \
            .where(F.col("max_ts").isNotNull()) \
            .select("max_ts", minute_of_day("max_ts").alias("time_bucket"), "max_bucket")
        clock_path = write_batch(clock, root, "clock", batch_id)

        if self.client_factory:
            write_hashes(spark.read.schema("key string, fields map<string,string>").parquet(serving_path), self.client_factory)
            publish_clock(spark.read.schema(CLOCK_DDL).parquet(clock_path), self.client_factory)

        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            compact_changes(spark, root)


def with_partitions(spark: SparkSession, n: int | None, start):
    """Run ``start`` with ``n`` shuffle partitions; the session keeps its own setting.

    A streaming query copies the session settings when it starts, and its
    checkpoint then fixes the number of state partitions for every restart.
    """
    if n is None:
        return start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        return start()
    finally:
        spark.conf.set(key, before)


def start_live_view(messages: DataFrame, root: str, trigger: dict | None = None, approx: bool = False,
                    records: DataFrame | None = None,
                    compact_every: int | None = 100, state_partitions: int | None = None,
                    client_factory: Callable[[], KeyValueClient] | None = None) -> list[StreamingQuery]:
    """Start the live view over state-function input ``messages``.

    ``root`` is a shared folder holding the checkpoints and every output.
    ``trigger`` is passed to ``DataStreamWriter.trigger``; the default is a
    one-second processing-time trigger.  With ``records``, rejected lines
    are quarantined by a second query.
    ``state_partitions`` sets the number of state partitions at the first
    start of ``root``'s checkpoint (the session's shuffle partitions if None).
    ``client_factory`` makes clients of a key-value store: every batch replaces
    its key ``current`` and publishes the clock's minute on the channel ``time``.
    """
    trigger = trigger or {"processingTime": "1 second"}
    queries = []
    if records is not None:
        queries.append(rejected_records(records).writeStream.format("parquet")
                       .option("path", f"{root}/rejects")
                       .option("checkpointLocation", f"{root}/checkpoints/rejects")
                       .trigger(**trigger).start())
    writer = (track_rides(messages).writeStream
              .foreachBatch(LiveViewSink(root, approx, compact_every, client_factory))
              .option("checkpointLocation", f"{root}/checkpoints/live")
              .trigger(**trigger))
    queries.append(with_partitions(messages.sparkSession, state_partitions, writer.start))
    return queries


def run_until_caught_up(queries: list[StreamingQuery]) -> None:
    """Wait for ``availableNow`` queries to finish; re-raise their failures."""
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise q.exception()


# --- reading the outputs -----------------------------------------------------

def live_stats(spark: SparkSession, root: str) -> DataFrame:
    """The live statistics of the newest finished batch."""
    path = latest_batch(spark, root, "stats")
    return spark.read.parquet(path) if path else spark.createDataFrame([], STATS_DDL)


def serving_current(spark: SparkSession, root: str) -> DataFrame:
    """The serving record ``current`` of the newest finished batch."""
    path = latest_batch(spark, root, "serving")
    if path:
        return spark.read.parquet(path)
    return current_record(spark.createDataFrame([], STATS_DDL))


def clock(spark: SparkSession, root: str) -> DataFrame:
    """The clock of the newest finished batch (no row before the first data)."""
    path = latest_batch(spark, root, "clock")
    return spark.read.parquet(path) if path else spark.createDataFrame([], CLOCK_DDL)


def clock_channel(spark: SparkSession, root: str) -> DataFrame:
    """Every published clock value with its batch id.

    The clock folder is read whole (Spark lists it in parallel and turns the
    ``batch=`` folders into a column), so reading stays cheap on a long stream.
    A batch being committed on a running stream may be missing.
    """
    if latest_batch(spark, root, "clock") is None:
        return spark.createDataFrame([], "batch_id bigint, " + CLOCK_DDL)
    out = spark.read.schema(CLOCK_DDL + ", batch bigint").parquet(f"{root}/clock")
    return out.select(F.col("batch").alias("batch_id"), "max_ts", "time_bucket", "max_bucket")


CHANGES_DDL = "ride_id bigint, zone int, eta_s double, weight bigint"


def _net_changes(spark: SparkSession, root: str) -> DataFrame:
    """The change log summed per ride and state: the newest compaction plus later batches.

    Later batches are read by pruning the ``batch=`` folders of the change log,
    so no list of folders is built on the driver.  On a running stream, a batch
    that is being committed may be partly visible; read after a stop for an
    exact answer.
    """
    done = batch_ids(spark, root, "compacted")
    upto = done[-1] if done else -1
    parts = []
    if done:
        parts.append(spark.read.schema(CHANGES_DDL).parquet(batch_path(root, "compacted", upto)))
    if latest_batch(spark, root, "changes") is not None:
        changes = spark.read.schema("ride_id bigint, zone int, eta_s double, weight int, batch bigint") \
            .parquet(f"{root}/changes")
        parts.append(_with_nan(changes.where((F.col("batch") > upto) & (F.col("weight") != 0)))
                     .select("ride_id", "zone", "eta_s", F.col("weight").cast("bigint")))
    if not parts:
        return spark.createDataFrame([], CHANGES_DDL)
    merged = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return (merged.groupBy("ride_id", "zone", "eta_s").agg(F.sum("weight").cast("bigint").alias("weight"))
            .where(F.col("weight") != 0))


def compact_changes(spark: SparkSession, root: str) -> int | None:
    """Fold every finished change batch into one compacted snapshot; return its batch id.

    Readers then read the compaction and only later batches.  Nothing is
    deleted: batch folders stay for their owner to expire.
    """
    ids = batch_ids(spark, root, "changes")
    if not ids:
        return None
    upto = ids[-1]
    done = batch_ids(spark, root, "compacted")
    if done and done[-1] >= upto:
        return done[-1]
    net = _net_changes(spark, root)
    write_batch(net, root, "compacted", upto)
    return upto


def ride_state(spark: SparkSession, root: str) -> DataFrame:
    """Outstanding rides now: the change log summed per ride and state."""
    return _net_changes(spark, root).where(F.col("weight") > 0).select("ride_id", "zone", "eta_s")
