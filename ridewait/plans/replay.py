"""Build the replay log of ride messages from a day of taxi trips.

Trips carry no wait, so each trip gets a reproducible exponential wait
(hashed from its cab and pickup time).  The request happened that long
before the pickup.  Rides are numbered by request time; every ride yields a
request, an ETA update every ``step_s`` seconds strictly between request and
pickup, and a pickup.  The log is numbered by ``(ts, REQ < ETA < PKP,
ride_id)``.  Everything is one lazy plan: stages pass DataFrames, never
files, and numbering never funnels rows through one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, functions as F

from ridewait.functions.encode import type_rank
from ridewait.functions.grid import grid_zone
from ridewait.functions.timebuckets import LOG_TS_FORMAT, utc_time
from ridewait.functions.waits import MEAN_WAIT_S, exponential_wait
from ridewait.operators.numbering import number_rows

LOG_COLUMNS = ("seq", "ride_id", "ts", "longitude", "latitude", "value_s", "msg_type")
# Header line of the replay CSV: an unnamed first column, then the field names.
LOG_CSV_HEADER = ",ride_id,timestamp,longitude,latitude,wait_time,msg_type"
LOG_DDL = ("seq BIGINT, ride_id BIGINT, ts TIMESTAMP, longitude DOUBLE, latitude DOUBLE, "
           "value_s DOUBLE, msg_type STRING")
ETA_STEP_S = 2


def trips_in_day(trips: DataFrame, start: str | datetime, end: str | datetime) -> DataFrame:
    """Trips with a pickup strictly between ``start`` and ``end`` (both excluded)."""
    kept = trips.where((F.col("pickup_datetime") > utc_time(start)) & (F.col("pickup_datetime") < utc_time(end)))
    return kept.select("medallion", "hack_license", F.col("pickup_datetime").alias("pickup_ts"),
                       F.col("pickup_longitude").alias("longitude"),
                       F.col("pickup_latitude").alias("latitude"))


def with_waits(trips: DataFrame, mean_s: float = MEAN_WAIT_S, ts: str = "pickup_ts") -> DataFrame:
    """Add each trip's reproducible exponential ``wait_s``."""
    return trips.withColumn("wait_s", exponential_wait(F.col("medallion"), F.col(ts), mean_s))


def ride_table(day_trips: DataFrame, mean_s: float = MEAN_WAIT_S) -> DataFrame:
    """Rides numbered from 0 by request time (then pickup, cab, licence, point)."""
    rides = with_waits(day_trips, mean_s) \
        .withColumn("request_ts", F.timestamp_add("SECOND", -F.col("wait_s"), F.col("pickup_ts")))
    rest = [F.col(c).asc_nulls_first() for c in
            ("pickup_ts", "medallion", "hack_license", "longitude", "latitude")]
    numbered = number_rows(rides, "ride_id", ["request_ts"], rest)
    return numbered.select("ride_id", "request_ts", "pickup_ts", "longitude", "latitude", "wait_s")


def request_pickup_events(rides: DataFrame) -> DataFrame:
    """One REQ at request time and one PKP at pickup time, both with the full wait."""
    def event(kind: str, ts: str) -> DataFrame:
        return rides.select("ride_id", F.lit(kind).alias("msg_type"), F.col(ts).alias("ts"),
                            "longitude", "latitude", F.col("wait_s").alias("wait_time"))
    return event("REQ", "request_ts").unionByName(event("PKP", "pickup_ts"))


def eta_updates(rides: DataFrame, step_s: int = ETA_STEP_S) -> DataFrame:
    """Countdown rows at request + i for i = step, 2 step, ... strictly below the wait."""
    offsets = F.when(F.col("wait_s") > step_s, F.sequence(F.lit(step_s), F.col("wait_s") - 1, F.lit(step_s)))
    return (rides.withColumn("_i", F.explode(offsets))
            .select("ride_id", F.timestamp_add("SECOND", F.col("_i"), F.col("request_ts")).alias("ts"),
                    "longitude", "latitude", (F.col("wait_s") - F.col("_i")).alias("eta_s")))


def message_log(rides: DataFrame, step_s: int = ETA_STEP_S) -> DataFrame:
    """The replay log: all messages of all rides, numbered in log order."""
    events = request_pickup_events(rides).select(
        "ride_id", "ts", "longitude", "latitude", F.col("wait_time").cast("double").alias("value_s"), "msg_type")
    updates = eta_updates(rides, step_s).select(
        "ride_id", "ts", "longitude", "latitude", F.col("eta_s").cast("double").alias("value_s"),
        F.lit("ETA").alias("msg_type"))
    messages = events.unionByName(updates).withColumn("_rank", type_rank(F.col("msg_type")))
    numbered = number_rows(messages, "seq", ["ts", "_rank"], [F.col("ride_id")])
    return numbered.select(*LOG_COLUMNS)


def log_lines(log: DataFrame) -> DataFrame:
    """Text lines of the log: seq, ride, time, point, value, type; nulls empty."""
    body = F.to_csv(F.struct(*LOG_COLUMNS), {"timestampFormat": LOG_TS_FORMAT, "nullValue": ""})
    return log.select("seq", body.alias("line"))


def pickups_of_rides(rides: DataFrame) -> DataFrame:
    """The log's pickups straight from the ride table, without building updates."""
    return rides.select(F.col("ride_id").alias("seq"), F.col("pickup_ts").alias("ts"), "longitude",
                        "latitude", F.col("wait_s").cast("double").alias("value_s"))


def replay_state_at(rides: DataFrame, as_of: str | datetime, step_s: int = ETA_STEP_S) -> DataFrame:
    """Outstanding rides of the replay log at ``as_of``, in closed form.

    In the log a ride is outstanding from its request until its pickup; its
    newest message is the latest update at ``request + i`` (``i`` a multiple
    of ``step_s``, ``step_s <= i < wait``) not after ``as_of``, else the
    request.  This equals folding the log's messages up to ``as_of`` by
    ``seq`` without materialising the updates.
    """
    t = utc_time(as_of)
    elapsed = F.unix_seconds(t) - F.unix_seconds("request_ts")
    last_i = F.least(F.floor(elapsed / step_s) * step_s,
                     F.floor((F.col("wait_s") - 1) / step_s) * step_s)
    eta = F.when(last_i >= step_s, F.col("wait_s") - last_i).otherwise(F.col("wait_s"))
    waiting = (F.col("request_ts") <= t) & (F.col("pickup_ts") > t)
    return rides.where(waiting).select(
        "ride_id", grid_zone("longitude", "latitude").alias("zone"), eta.cast("double").alias("eta_s"))
