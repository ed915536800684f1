"""Per-ride state of the live view, kept by ``applyInPandasWithState``.

The state is the mergeable fold of :mod:`ridewait.operators.ridestate`:
order keys (three longs) of the newest pickup, of the newest request or
update with its ETA, and of the newest such message with a known zone.
Rows within a group arrive in no particular order; the merge is a maximum,
so the result does not depend on it, nor on how records fall into batches.

When a ride's resolved state changes, the function emits a retraction of
the old state (weight -1) and the new state (weight +1).  Summed over all
batches, these changes give the current set of outstanding rides, and
summed per (zone, ETA) they give the histogram the live statistics come
from.  Each block of rides also emits one weight-0 row with the newest message time
and minute of day it saw, from which the clock is kept in the same batch.
"""

from __future__ import annotations

import warnings
from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ridewait.functions.encode import type_rank

# pandas warns on every concatenation of change frames with all-null columns
# inside the Arrow serializer; the frames are well-typed, so keep worker logs quiet.
warnings.filterwarnings("ignore", category=FutureWarning, module="pyspark.sql.pandas.serializers")

# Order keys are (t, r, s) longs; a null ``s`` sorts first, as in Spark.
NULL_KEY = -(1 << 63)

STATE_SCHEMA = T.StructType([
    T.StructField(name, kind) for name, kind in [
        ("has_pkp", T.BooleanType()), ("pkp_t", T.LongType()), ("pkp_r", T.LongType()), ("pkp_s", T.LongType()),
        ("has_upd", T.BooleanType()), ("upd_t", T.LongType()), ("upd_r", T.LongType()), ("upd_s", T.LongType()),
        ("upd_v", T.DoubleType()),
        ("has_zon", T.BooleanType()), ("zon_t", T.LongType()), ("zon_r", T.LongType()), ("zon_s", T.LongType()),
        ("zon_v", T.IntegerType()), ("touched_ms", T.LongType()),
    ]
])

# Rides are kept in blocks of 256 neighbouring ids: calling the state function costs
# far more than folding a ride, and a block never outgrows its 256 rides.  A block is
# stored as the bytes of an array, which is much faster to hand over than rows.
BLOCK_BITS = 8
BLOCK_SCHEMA = T.StructType([T.StructField("rides", T.BinaryType())])
RIDE = np.dtype([("ride_id", "<i8")] + [
    (f.name, {"boolean": "?", "double": "<f8", "integer": "<i4"}.get(f.dataType.typeName(), "<i8"))
    for f in STATE_SCHEMA.fields])

CHANGE_SCHEMA = T.StructType([
    T.StructField("ride_id", T.LongType()),
    T.StructField("zone", T.IntegerType()),
    T.StructField("eta_s", T.DoubleType()),
    T.StructField("weight", T.IntegerType()),
    T.StructField("max_ts_us", T.LongType()),
    T.StructField("max_bucket", T.IntegerType()),
])

# pandas types of these columns.
CHANGE_TYPES = (("ride_id", "int64"), ("zone", "Int32"), ("eta_s", "float64"), ("weight", "int32"),
                ("max_ts_us", "Int64"), ("max_bucket", "Int32"))

EMPTY = (False, 0, 0, 0, False, 0, 0, 0, 0.0, False, 0, 0, 0, 0, 0)

# Columns the state function reads; all numeric, so Arrow batches stay cheap.
INPUT_COLUMNS = ("ride_id", "is_pkp", "zone", "eta_s", "o_t", "o_r", "o_s", "ts_us")

MICROS_PER_MINUTE = 60_000_000
MINUTES_PER_DAY = 1440


def order_columns(order: str) -> list:
    """``o_t, o_r, o_s`` of event order (time, type rank, seq) or arrival order."""
    if order == "event":
        parts = [F.unix_micros("ts"), type_rank(F.col("msg_type")).cast("long"), F.col("seq")]
    elif order == "arrival":
        parts = [F.unix_micros("arrival_ts"), F.col("topic_partition").cast("long"), F.col("record_offset")]
    else:
        raise ValueError(f"unknown order {order!r}; use 'event' or 'arrival'")
    return [parts[0].alias("o_t"), parts[1].alias("o_r"),
            F.coalesce(parts[2], F.lit(NULL_KEY)).alias("o_s")]


def _messages(batch: pd.DataFrame) -> Iterator[tuple]:
    """``ride_id``, order key, pickup or not, zone (None: unknown) and ETA of each message."""
    zones = batch["zone"].to_numpy(dtype=np.float64, na_value=np.nan).tolist()
    etas = batch["eta_s"].to_numpy(dtype=np.float64, na_value=np.nan).tolist()
    keys = zip(batch["o_t"].tolist(), batch["o_r"].tolist(), batch["o_s"].tolist())
    for ride, key, is_pkp, zone, eta in zip(batch["ride_id"].tolist(), keys, batch["is_pkp"].tolist(), zones, etas):
        yield ride, key, is_pkp, None if zone != zone else int(zone), eta


def _add(state: tuple, key: tuple, is_pkp: bool, zone: int | None, eta: float) -> tuple:
    """The state of a ride after one more of its messages, which may be older than those before."""
    if is_pkp:
        return state if state[0] and key <= state[1:4] else (True, *key, *state[4:])
    if not state[4] or key > state[5:8]:
        state = (*state[:4], True, *key, eta, *state[9:])
    if zone is not None and (not state[9] or key > state[10:13]):
        state = (*state[:9], True, *key, zone, *state[14:])
    return state


def merge(state: tuple, batch: pd.DataFrame) -> tuple:
    """Fold a batch of one ride's messages into its state."""
    for _, *message in _messages(batch):
        state = _add(state, *message)
    return state


def resolve(state: tuple) -> tuple | None:
    """(zone or None, eta) of an outstanding ride, else None."""
    has_pkp, pkp = state[0], tuple(state[1:4])
    if not state[4] or (has_pkp and not tuple(state[5:8]) > pkp):
        return None
    zone = state[13] if state[9] and (not has_pkp or tuple(state[10:13]) > pkp) else None
    return zone, state[8]


def fold_rides(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Fold the new messages of a block of rides into their states and emit the changes."""
    known = {ride[0]: ride[1:] for ride in np.frombuffer(state.get[0], RIDE).tolist()} if state.exists else {}
    new, max_ts, max_minute = {}, None, None
    for batch in batches:
        for ride, *message in _messages(batch):
            new[ride] = _add(new.get(ride) or known.get(ride, EMPTY), *message)
        ts = batch["ts_us"].to_numpy(dtype=np.int64)
        top, top_minute = int(ts.max()), int((ts // MICROS_PER_MINUTE % MINUTES_PER_DAY).max())
        max_ts = top if max_ts is None else max(max_ts, top)
        max_minute = top_minute if max_minute is None else max(max_minute, top_minute)
    rows = []
    for ride, now in new.items():
        before, after = resolve(known.get(ride, EMPTY)), resolve(now)
        if before != after:
            if before is not None:
                rows.append((ride, before[0], before[1], -1, None, None))
            if after is not None:
                rows.append((ride, after[0], after[1], 1, None, None))
    if any(now != known.get(ride) for ride, now in new.items()):
        state.update((np.array([(ride, *now) for ride, now in (known | new).items()], RIDE).tobytes(),))
    rows.append((next(iter(new)), None, None, 0, max_ts, max_minute))
    yield pd.DataFrame({name: pd.array(values, dtype=kind) for (name, kind), values in zip(CHANGE_TYPES, zip(*rows))})


def _chunks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The batches joined to chunks of at least ``rows`` rows, but for the last."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= rows:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, n = [], 0
    if n:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def newest_messages(batches: Iterator[pa.RecordBatch], chunk_rows: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Of each chunk of the input only the messages that can change a ride's state or the clock.

    Per ride (and per ``minute`` where the messages have one) these are the
    newest pickup, the newest update and the newest update with a zone; for the clock the rows with the latest time and the
    latest minute of day.  A ride that sends most messages thus reaches the
    state function as a few rows for each chunk.
    """
    for batch in _chunks(batches, chunk_rows):
        def numbers(name: str) -> np.ndarray:
            return batch.column(name).to_numpy(zero_copy_only=False)

        rides, ts = numbers("ride_id"), numbers("ts_us")
        minutes = numbers("minute") if "minute" in batch.schema.names else np.zeros(len(batch), np.int8)
        order = np.lexsort((numbers("o_s"), numbers("o_r"), numbers("o_t"), minutes, rides))
        picked_up = numbers("is_pkp").astype(bool)
        zoned = batch.column("zone").is_valid().to_numpy(zero_copy_only=False)
        kept = {int(ts.argmax()), int((ts // MICROS_PER_MINUTE % MINUTES_PER_DAY).argmax())}
        for kind in (picked_up, ~picked_up, ~picked_up & zoned):
            rows = order[kind[order]]
            other = (rides[rows][1:] != rides[rows][:-1]) | (minutes[rows][1:] != minutes[rows][:-1])
            last = np.append(other, True)[:len(rows)]
            kept.update(rows[last].tolist())
        yield batch.take(pa.array(sorted(kept), pa.int64()))


def track_rides(messages: DataFrame) -> DataFrame:
    """Stateful fold of every ride; one change stream for statistics, state and clock.

    Every ride is remembered, so a late update can never revive a picked-up
    ride.
    """
    rows = messages.select(*INPUT_COLUMNS)
    return (rows.mapInArrow(newest_messages, rows.schema)
            .withColumn("block", F.shiftright("ride_id", BLOCK_BITS)).groupBy("block")
            .applyInPandasWithState(fold_rides, CHANGE_SCHEMA, BLOCK_SCHEMA, "append", GroupStateTimeout.NoTimeout))
