"""The state of each ride after a set of messages, as a mergeable aggregate.

Folding a ride's messages in some order (a pickup clears the ride; a request
or ETA update sets the ETA, and the zone when it is known) ends in a state
that depends on three values only:

* ``pkp``  the order key of the newest pickup,
* ``upd``  the order key and ETA of the newest request or update,
* ``zon``  the order key and zone of the newest update with a known zone.

The ride is outstanding when ``upd`` is newer than ``pkp``; its zone counts
when ``zon`` is newer too.  Each value is a ``max`` over structs, so the fold
becomes one partial + final aggregation by ride: map-side combining absorbs a
ride that sends a third of all messages, and partial states of disjoint
message sets merge with the same ``max``.

The order key is a struct.  Event order is ``(ts, REQ < ETA < PKP, seq)``;
arrival order is the record's position on the topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ridewait.functions.encode import type_rank

STATE_COLUMNS = ("pkp", "upd", "zon")


def event_order(ts: str = "ts", msg_type: str = "msg_type", seq: str = "seq") -> Column:
    """Order key of event time: time, then lifecycle rank, then sequence number."""
    return F.struct(F.col(ts).alias("t"), type_rank(F.col(msg_type)).alias("r"),
                    F.col(seq).alias("s"))


def arrival_order(arrival_ts: str = "arrival_ts", partition: str = "topic_partition",
                  offset: str = "record_offset") -> Column:
    """Order key of arrival: append time, then partition and offset."""
    return F.struct(F.col(arrival_ts).alias("t"), F.col(partition).cast("long").alias("r"),
                    F.col(offset).alias("s"))


def state_agg_columns(order: Column, prefix: str = "", zone: str = "zone", eta: str = "eta_s",
                      msg_type: str = "msg_type") -> list[Column]:
    """The three state aggregates for one order; ``prefix`` names them apart."""
    is_pkp = F.col(msg_type) == "PKP"
    return [F.max(F.when(is_pkp, order)).alias(f"{prefix}pkp"),
            F.max(F.when(~is_pkp, F.struct(order.alias("o"), F.col(eta).cast("double").alias("v"))))
            .alias(f"{prefix}upd"),
            F.max(F.when(~is_pkp & F.col(zone).isNotNull(), F.struct(order.alias("o"), F.col(zone).alias("v"))))
            .alias(f"{prefix}zon")]


def state_partials(messages: DataFrame, order: Column, keys: tuple[str, ...] = ("ride_id",),
                   zone: str = "zone", eta: str = "eta_s", msg_type: str = "msg_type") -> DataFrame:
    """Per ride (and any extra ``keys``): the three state values.

    ``messages`` carry ``msg_type``, ``zone`` and ``eta`` (the value of a request
    or update).  Rows whose order key is null are ignored.
    """
    return messages.groupBy(*keys).agg(*state_agg_columns(order, "", zone, eta, msg_type))


def merge_partials(partials: DataFrame, keys: tuple[str, ...] = ("ride_id",)) -> DataFrame:
    """Merge partial states of disjoint message sets (the same ``max``)."""
    return partials.groupBy(*keys).agg(*[F.max(c).alias(c) for c in STATE_COLUMNS])


def outstanding_col(prefix: str = "") -> Column:
    """True when the newest update is newer than the newest pickup."""
    pkp, upd = F.col(f"{prefix}pkp"), F.col(f"{prefix}upd")
    return upd.isNotNull() & (pkp.isNull() | (upd["o"] > pkp))


def zone_col(prefix: str = "") -> Column:
    """The newest known zone, when it is newer than the newest pickup."""
    pkp, zon = F.col(f"{prefix}pkp"), F.col(f"{prefix}zon")
    return F.when(zon.isNotNull() & (pkp.isNull() | (zon["o"] > pkp)), zon["v"])


def resolve_state(partials: DataFrame, keys: tuple[str, ...] = ("ride_id",)) -> DataFrame:
    """Outstanding rides: ``keys``, ``zone`` (null when unknown), ``eta_s``."""
    return (partials.where(outstanding_col())
            .select(*keys, zone_col().cast("int").alias("zone"), F.col("upd.v").alias("eta_s")))


def ride_states(messages: DataFrame, order: Column, keys: tuple[str, ...] = ("ride_id",)) -> DataFrame:
    """Fold every ride's messages in ``order``; one row per outstanding ride."""
    return resolve_state(state_partials(messages, order, keys), keys)
