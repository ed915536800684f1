"""What booked rides tell beyond trips: real request times, riders who gave up, and missing cars."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, functions as F

from ridewait.functions.grid import grid_zone
from ridewait.functions.timebuckets import utc_time
from ridewait.operators.numbering import number_rows

MAX_WAIT_S = 10_800  # longer waits are clock faults
_HOUR = 3600


def _whole_second(column: str) -> Column:
    return F.date_trunc("second", F.col(column))


def booked_rides(bookings: DataFrame, start: str | datetime, end: str | datetime,
                 max_wait_s: int = MAX_WAIT_S) -> DataFrame:
    """Rides picked up strictly between ``start`` and ``end``, with their real waits, numbered by request time.

    The columns are those of :func:`ridewait.plans.replay.ride_table`.
    Bookings whose wait is unknown, negative or above ``max_wait_s`` are left out.
    """
    once = (bookings.select("booking_id", _whole_second("requested_at").alias("request_ts"),
                            _whole_second("picked_up_at").alias("pickup_ts"), "longitude", "latitude")
            .where((F.col("pickup_ts") > utc_time(start)) & (F.col("pickup_ts") < utc_time(end)))
            .dropDuplicates(["booking_id"]))
    wait = F.unix_seconds("pickup_ts") - F.unix_seconds("request_ts")
    rides = once.where(wait.between(0, max_wait_s)).withColumn("wait_s", wait.cast("int"))
    return (number_rows(rides, "ride_id", ["request_ts"], [F.col("pickup_ts"), F.col("booking_id")])
            .select("ride_id", "request_ts", "pickup_ts", "longitude", "latitude", "wait_s"))


def true_waits(bookings: DataFrame, max_wait_s: int = MAX_WAIT_S) -> DataFrame:
    """Median and 90th percentile of the waits of each zone's riders, counting those who gave up.

    A rider who gave up would have waited longer, so the share still waiting is
    the Kaplan-Meier estimate.  It is a running product over the waits of a
    zone, taken first over whole seconds and then within each, so no window holds
    more than ``max_wait_s`` seconds or the microseconds of one.
    """
    end = F.coalesce("picked_up_at", "cancelled_at")
    waits = (bookings.select("booking_id", grid_zone("longitude", "latitude").alias("zone"),
                             F.col("picked_up_at").isNotNull().cast("int").alias("pickup"),
                             (F.unix_micros(end) - F.unix_micros("requested_at")).alias("wait_us"))
             .where(F.col("zone").isNotNull() & F.col("wait_us").between(0, max_wait_s * 1_000_000))
             .dropDuplicates(["booking_id"])
             .groupBy("zone", "wait_us").agg(F.count("*").alias("n"), F.sum("pickup").alias("pickups"))
             .withColumn("second", F.expr("wait_us div 1000000")))
    later = Window.partitionBy("zone").orderBy(F.desc("second")).rowsBetween(Window.unboundedPreceding, -1)
    seconds = (waits.groupBy("zone", "second").agg(F.sum("n").alias("n"))
               .select("zone", "second", F.coalesce(F.sum("n").over(later), F.lit(0)).alias("later")))
    longest_first = Window.partitionBy("zone", "second").orderBy(F.desc("wait_us"))
    waiting = F.col("later") + F.sum("n").over(longest_first)
    # Logarithms of the share that stays, so that products become sums.
    stays = F.when(waiting == F.col("pickups"), F.lit(float("-inf"))).otherwise(F.log1p(-F.col("pickups") / waiting))
    steps = waits.join(seconds, ["zone", "second"]).withColumn("stays", stays)
    earlier = Window.partitionBy("zone").orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    before = (steps.groupBy("zone", "second").agg(F.sum("stays").alias("stays"))
              .select("zone", "second", F.coalesce(F.sum("stays").over(earlier), F.lit(0.0)).alias("before")))
    shortest_first = Window.partitionBy("zone", "second").orderBy("wait_us")
    share = F.exp(F.col("before") + F.sum("stays").over(shortest_first))
    curve = steps.join(before, ["zone", "second"]).withColumn("share", share)

    def reached(limit: float) -> Column:
        return F.min(F.when((F.col("pickups") > 0) & (F.col("share") < limit + 1e-9), F.col("wait_us"))) / 1e6

    return curve.groupBy("zone").agg(
        F.sum("n").alias("bookings"), F.sum(F.col("n") - F.col("pickups")).alias("given_up"),
        reached(0.5).alias("median_wait_s"), reached(0.1).alias("p90_wait_s"))


def free_cabs(trips: DataFrame, max_break_s: int = 3600) -> DataFrame:
    """Stretches ``zone, from_s, to_s`` in which a cab stood free between two trips.

    A cab is busy while any of its trips lasts, and stands where the last one
    ended.  Breaks above ``max_break_s`` are off duty.  Trips that start in the
    same second are merged first, so a cab's window is bounded by the time span.
    """
    begin, end = F.unix_seconds("pickup_datetime"), F.unix_seconds("dropoff_datetime")
    zone = grid_zone("dropoff_longitude", "dropoff_latitude")
    # The latest end first, then the smallest zone; a null zone loses to any other.
    ended = (trips.select("medallion", begin.alias("to_s"), end.alias("end_s"), (-zone).alias("place"))
             .where("end_s > to_s").groupBy("medallion", "to_s").agg(F.max(F.struct("end_s", "place")).alias("ended")))
    earlier = Window.partitionBy("medallion").orderBy("to_s").rowsBetween(Window.unboundedPreceding, -1)
    free = ended.withColumn("ended", F.max("ended").over(earlier))
    return (free.select((-F.col("ended.place")).alias("zone"), F.col("ended.end_s").alias("from_s"), "to_s")
            .where(F.col("zone").isNotNull() & (F.col("to_s") - F.col("from_s")).between(1, max_break_s)))


def waiting_riders(bookings: DataFrame, max_wait_s: int = MAX_WAIT_S) -> DataFrame:
    """Stretches ``zone, from_s, to_s`` in which a rider waited, until the pickup or until giving up."""
    rows = bookings.select("booking_id", grid_zone("longitude", "latitude").alias("zone"),
                           F.unix_seconds("requested_at").alias("from_s"),
                           F.unix_seconds(F.coalesce("picked_up_at", "cancelled_at")).alias("to_s"))
    return (rows.where(F.col("zone").isNotNull() & (F.col("to_s") - F.col("from_s")).between(1, max_wait_s))
            .dropDuplicates(["booking_id"]).drop("booking_id"))


def supply_gap(trips: DataFrame, bookings: DataFrame, max_break_s: int = 3600,
               max_wait_s: int = MAX_WAIT_S) -> DataFrame:
    """Free seconds of cabs and waiting seconds of riders per hour and zone, and how many cars are missing."""
    stretches = (free_cabs(trips, max_break_s).withColumn("free", F.lit(1))
                 .unionByName(waiting_riders(bookings, max_wait_s).withColumn("free", F.lit(0))))
    hourly = stretches.withColumn("hour", F.explode(F.expr(f"sequence(from_s div {_HOUR}, (to_s - 1) div {_HOUR})")))
    held = F.least("to_s", (F.col("hour") + 1) * _HOUR) - F.greatest("from_s", F.col("hour") * _HOUR)
    sums = hourly.groupBy("hour", "zone").agg(F.sum(held * F.col("free")).alias("free_s"),
                                              F.sum(held * (1 - F.col("free"))).alias("waiting_s"))
    return sums.select(F.timestamp_seconds(F.col("hour") * _HOUR).alias("hour_start"), "zone", "free_s", "waiting_s",
                       ((F.col("waiting_s") - F.col("free_s")) / _HOUR).alias("missing_cars"))
