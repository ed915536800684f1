"""Replay the archive over time: ride state at an instant, and per minute.

The state of every ride at an instant is the mergeable fold of
:mod:`ridewait.operators.ridestate` over messages up to that instant.  For
a whole day of minutes the fold is not repeated 1,440 times: messages are
grouped by the first minute whose end includes them, the per-minute partial
states are merged with a running ``max`` per ride (a ride has at most one
row per minute, so no window partition can grow with the data), and each
resulting state holds until the ride's next active minute.  Identical
state intervals are pre-aggregated into weights before being expanded to
minutes, and the statistics use weighted aggregates.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, functions as F

from ridewait.operators.ridestate import (
    STATE_COLUMNS, event_order, outstanding_col, resolve_state, state_partials, zone_col,
)
from ridewait.operators.stats import eta_stats
from ridewait.functions.timebuckets import minute_of_day, utc_time


def with_eta(messages: DataFrame) -> DataFrame:
    """ETA of a request or update is its value; a pickup carries none."""
    return messages.withColumn("eta_s", F.when(F.col("msg_type") != "PKP", F.col("value_s")))


def ride_state_at(messages: DataFrame, as_of: str | datetime, order: Column | None = None) -> DataFrame:
    """Outstanding rides after every message with ``ts <= as_of``.

    ``messages`` have ``ride_id, ts, msg_type, zone, value_s, seq``; rows
    landed twice need no removal, as the fold keeps maxima.
    """
    order = order if order is not None else event_order()
    upto = with_eta(messages.where(F.col("ts") <= utc_time(as_of)))
    return resolve_state(state_partials(upto, order))


def zone_stats(states: DataFrame, keys: tuple[str, ...] = (), approx: bool = False) -> DataFrame:
    """Per-zone statistics of outstanding rides that have a zone."""
    known = states.where(F.col("zone").isNotNull() & F.col("eta_s").isNotNull())
    return eta_stats(known, [*keys, "zone"], approx=approx)


def minute_index(ts: Column, start: Column, lag_s: int) -> Column:
    """Index of the first minute ``i`` with ``start + 60 i + lag_s >= ts``."""
    micros = F.unix_micros(ts) - F.unix_micros(start) - F.lit(lag_s * 1_000_000)
    return F.ceil(micros / F.lit(60_000_000.0)).cast("long")


def state_intervals(messages: DataFrame, order: Column, index: Column, n_minutes: int) -> DataFrame:
    """Outstanding-ride states as minute intervals ``[i0, i1)`` within the range.

    A message counts from minute ``index`` on (messages before the range
    from minute 0, those after it not at all).
    """
    tagged = with_eta(messages).withColumn("_i", F.greatest(index, F.lit(0)).cast("long")) \
        .where(F.col("_i") < n_minutes)
    parts = state_partials(tagged, order, keys=("ride_id", "_i"))
    running = Window.partitionBy("ride_id").orderBy("_i").rowsBetween(Window.unboundedPreceding, 0)
    merged = parts.select("ride_id", "_i", *[F.max(c).over(running).alias(c) for c in STATE_COLUMNS],
                          F.lead("_i").over(Window.partitionBy("ride_id").orderBy("_i")).alias("_next"))
    return (merged.where(outstanding_col())
            .select("ride_id", zone_col().cast("int").alias("zone"), F.col("upd.v").alias("eta_s"),
                    F.col("_i").alias("i0"),
                    F.coalesce(F.col("_next"), F.lit(n_minutes)).alias("i1")))


def weighted_minutes(intervals: DataFrame, value_cols: list[str]) -> DataFrame:
    """Collapse equal intervals to weights, then expand to one row per minute."""
    grouped = intervals.groupBy(*value_cols, "i0", "i1").agg(F.count(F.lit(1)).alias("w"))
    return grouped.withColumn("i", F.explode(F.sequence(F.col("i0"), F.col("i1") - 1))) \
        .drop("i0", "i1")


def zone_stats_by_minute(messages: DataFrame, day_start: str | datetime, n_minutes: int = 1440,
                         order: Column | None = None) -> DataFrame:
    """Per (minute, zone): statistics at the end of each minute of the range.

    The state at minute start ``t`` covers every message with
    ``ts <= t + 59 s``, the whole history before the range included.
    """
    order = order if order is not None else event_order()
    start = utc_time(day_start)
    # The last cut-off is start + 60 n - 1 s; saying so lets the scan skip later rows.
    last_cut = F.timestamp_add("SECOND", F.lit(60 * n_minutes - 1), start)
    index = minute_index(F.col("ts"), start, 59)
    upto = messages.where(F.col("ts") <= last_cut)
    iv = state_intervals(upto, order, index, n_minutes).where(F.col("zone").isNotNull())
    minutes = weighted_minutes(iv, ["zone", "eta_s"])
    stats = eta_stats(minutes, ["i", "zone"], weight="w")
    return stats.select(F.timestamp_add("MINUTE", F.col("i"), start).alias("minute_start"),
                        "zone", "n", "avg_eta", "p90_eta")


def outstanding_by_minute(messages: DataFrame, range_start: str | datetime, n_minutes: int) -> DataFrame:
    """Riders waiting per zone at the start of each minute, from request to pickup.

    Per ride with a request and a pickup: ``r`` = earliest request, ``p`` =
    earliest pickup, zone of that request (smallest ``seq`` on ties); rides
    with no zone or ``p < r`` are left out.  A ride waits at ``t`` when
    ``r <= t < p``.
    """
    start = utc_time(range_start)
    rides = messages.groupBy("ride_id").agg(
        F.min(F.when(F.col("msg_type") == "REQ", F.struct("ts", "seq", "zone"))).alias("r"),
        F.min(F.when(F.col("msg_type") == "PKP", F.col("ts"))).alias("p"))
    rides = rides.where(F.col("r").isNotNull() & F.col("p").isNotNull()
                        & F.col("r.zone").isNotNull() & (F.col("p") >= F.col("r.ts")))
    first = minute_index(F.col("r.ts"), start, 0)
    last = minute_index(F.col("p"), start, 0) - 1
    iv = rides.select(F.col("r.zone").alias("zone"),
                      F.greatest(first, F.lit(0)).alias("i0"),
                      (F.least(last, F.lit(n_minutes - 1)) + 1).alias("i1")) \
        .where(F.col("i0") < F.col("i1"))
    minutes = weighted_minutes(iv, ["zone"])
    return (minutes.groupBy("i", "zone").agg(F.sum("w").cast("bigint").alias("waiting"))
            .select(F.timestamp_add("MINUTE", F.col("i"), start).alias("minute_start"), "zone", "waiting"))


def compare_to_typical(current: DataFrame, typical: DataFrame, keys: list[str],
                       on: tuple[str, ...] = ("time_bucket", "zone")) -> DataFrame:
    """Current minus typical per zone, labelled better, worse, same or no_baseline.

    ``current`` has ``keys`` (including ``time_bucket`` and ``zone``) and
    ``n, avg_eta, p90_eta``; the typical day is at most one row per bucket
    and zone, so its size is bounded by the grid.  ``on`` names the columns
    that find a zone's typical cell.
    """
    cur = current.select(*keys, F.col("n").alias("cur_n"), F.col("avg_eta").alias("cur_avg"),
                         F.col("p90_eta").alias("cur_p90"))
    typ = typical.select(*on, F.col("n").alias("typ_n"),
                         F.col("avg_eta").alias("typ_avg"), F.col("p90_eta").alias("typ_p90"))
    joined = cur.join(typ, on=list(on), how="left")
    diff = F.col("cur_avg") - F.col("typ_avg")
    label = (F.when(F.col("typ_n").isNull(), F.lit("no_baseline"))
             .when(diff < 0, F.lit("better")).when(diff > 0, F.lit("worse")).otherwise(F.lit("same")))
    return joined.withColumn("avg_diff", diff) \
        .withColumn("p90_diff", F.col("cur_p90") - F.col("typ_p90")) \
        .withColumn("label", label)


def service_deviation_by_minute(by_minute: DataFrame, typical: DataFrame) -> DataFrame:
    """Per-minute zone statistics joined to the typical day at the same minute of day."""
    cur = by_minute.withColumn("time_bucket", minute_of_day("minute_start"))
    out = compare_to_typical(cur, typical, ["minute_start", "time_bucket", "zone"])
    return out.select("minute_start", "zone", "cur_n", "cur_avg", "cur_p90", "typ_n", "typ_avg",
                      "typ_p90", "avg_diff", "label")
