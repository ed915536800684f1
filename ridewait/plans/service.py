"""How good the service and its forecasts were: underserved stretches, back-tests, ETA errors, delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ridewait.operators.backfill import weighted_samples
from ridewait.operators.stats import P90
from ridewait.plans.history import service_deviation_by_minute
from ridewait.plans.typical import bucket_pickups

_BLOCK = 4096  # topic offsets that are joined under one key


def underserved_episodes(by_minute: DataFrame, typical: DataFrame) -> DataFrame:
    """Longest runs of minutes in which a zone's mean ETA exceeds the typical one.

    ``by_minute`` has a row per minute and zone, so a zone's window is bounded
    by the minutes of the range.
    """
    worse = (service_deviation_by_minute(by_minute, typical)
             .where((F.col("avg_diff") > 0) & ~F.isnan("avg_diff")).select("zone", "minute_start", "avg_diff"))
    place = F.row_number().over(Window.partitionBy("zone").orderBy("minute_start"))
    return (worse.withColumn("run", F.unix_seconds("minute_start") / 60 - place)
            .groupBy("zone", "run")
            .agg(F.min("minute_start").alias("start_minute"), F.max("minute_start").alias("end_minute"),
                 F.count("*").alias("n_minutes"), F.avg("avg_diff").alias("avg_excess_s"),
                 F.max("avg_diff").alias("max_excess_s")).drop("run"))


def typical_day_backtest(pickups: DataFrame, period_s: int = 60) -> DataFrame:
    """Each day's waits per zone against the typical day of all other days.

    Samples are counted per day, bucket and zone first; the other days' mean
    is the difference of two sums, so no day is left out and computed anew.
    """
    bucketed = bucket_pickups(pickups, period_s, keep=("ts",))
    dated = bucketed.select("time_bucket", "zone", "wait_s", F.to_date("ts").alias("date"), F.col("time_bucket").alias("at"))
    shifted = F.floor((F.col("at") - F.col("eta_s") / period_s) * period_s / 86_400).cast("int")
    cell = Window.partitionBy("time_bucket", "zone")
    others = F.sum("n").over(cell) - F.col("n")
    days = (weighted_samples(dated, period_s, keys=("zone", "date", "at"))
            .groupBy(F.date_add("date", shifted).alias("day"), "time_bucket", "zone")
            .agg(F.sum("weight").alias("n"), F.sum(F.col("eta_s") * F.col("weight")).alias("total"))
            .select("day", "zone", (F.col("total") / F.col("n")).alias("actual"),
                    F.when(others > 0, (F.sum("total").over(cell) - F.col("total")) / others).alias("expected")))
    covered = F.col("expected").isNotNull()
    return days.groupBy("day", "zone").agg(
        F.count("*").alias("cells"), F.count("expected").alias("covered"),
        F.avg(F.when(covered, F.col("actual"))).alias("actual_avg_s"), F.avg("expected").alias("expected_avg_s"),
        F.avg(F.abs(F.col("actual") - F.col("expected"))).alias("avg_abs_error_s"))


def eta_accuracy(messages: DataFrame) -> DataFrame:
    """Errors of ETA updates against their ride's next pickup, per zone and hour.

    ``messages`` are valid ones, once each, with their zone.  The next pickup
    is looked for within the update's hour and then among the first pickups of
    later hours, so a ride that never ends isn't gathered in one window.
    """
    hourly = messages.withColumn("hour_start", F.date_trunc("hour", "ts"))
    pickup = F.when(F.col("msg_type") == "PKP", F.col("ts"))
    later = Window.partitionBy("ride_id").orderBy(F.desc("hour_start")).rowsBetween(Window.unboundedPreceding, -1)
    next_hours = (hourly.groupBy("ride_id", "hour_start").agg(F.min(pickup).alias("first"))
                  .select("ride_id", "hour_start", F.min("first").over(later).alias("later")))
    within = Window.partitionBy("ride_id", "hour_start").orderBy(F.desc("ts"))
    updates = (hourly.withColumn("soon", F.min(pickup).over(within)).where("msg_type = 'ETA' AND zone IS NOT NULL")
               .where(F.abs("value_s") < float("inf")).join(next_hours, ["ride_id", "hour_start"])
               .withColumn("picked_up", F.coalesce("soon", "later")).where("picked_up IS NOT NULL"))
    remaining = (F.unix_micros("picked_up") - F.unix_micros("ts")) / 1e6
    error = F.col("error")
    return (updates.select("zone", "hour_start", (F.col("value_s") - remaining).alias("error"))
            .groupBy("zone", "hour_start")
            .agg(F.count("*").alias("updates"), F.avg(error).alias("avg_error_s"),
                 F.avg(F.abs(error)).alias("avg_abs_error_s"), F.percentile(F.abs(error), F.lit(P90)).alias("p90_abs_error_s")))


def batch_latency(records: DataFrame, batches: DataFrame) -> DataFrame:
    """Delay from a record's arrival to the publication of its micro-batch, per batch.

    ``batches`` logs the offset ranges of micro-batches, possibly more than
    once.  Ranges are cut to the offsets that exist and to what no earlier
    range of the batch covers, then joined with the records in blocks of offsets.
    """
    published = batches.groupBy("batch_id").agg(F.min("published_at").alias("published_at"))
    held = records.groupBy("topic_partition").agg(F.min("record_offset").alias("low"), F.max("record_offset").alias("high"))
    before = (Window.partitionBy("batch_id", "topic_partition").orderBy("first_offset", "last_offset")
              .rowsBetween(Window.unboundedPreceding, -1))
    ranges = (batches.select("batch_id", "topic_partition", "first_offset", "last_offset").distinct()
              .join(held, "topic_partition")
              .withColumn("first_offset", F.greatest("first_offset", "low"))
              .withColumn("last_offset", F.least("last_offset", "high")).where("first_offset <= last_offset")
              .withColumn("covered", F.max("last_offset").over(before))
              .withColumn("first_offset", F.greatest("first_offset", F.col("covered") + 1)).where("first_offset <= last_offset")
              .withColumn("block", F.explode(F.expr(f"sequence(first_offset div {_BLOCK}, last_offset div {_BLOCK})")))
              .join(published, "batch_id").select("batch_id", "topic_partition", "first_offset", "last_offset", "block", "published_at"))
    delay = (F.unix_micros("published_at") - F.unix_micros("arrival_ts")) / 1e6
    included = (records.select("topic_partition", "record_offset", "arrival_ts", F.expr(f"record_offset div {_BLOCK}").alias("block"))
                .join(ranges, ["topic_partition", "block"]).where("record_offset BETWEEN first_offset AND last_offset")
                .select("batch_id", delay.alias("delay")).groupBy("batch_id")
                .agg(F.count("*").alias("records"), F.avg("delay").alias("avg_delay_s"),
                     F.percentile("delay", F.lit(P90)).alias("p90_delay_s"), F.max("delay").alias("max_delay_s")))
    return (published.join(included, "batch_id", "left")
            .select("batch_id", "published_at", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                    "avg_delay_s", "p90_delay_s", "max_delay_s"))
