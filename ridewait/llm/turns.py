"""Repair the turn structure of conversations with the fewest edits.

A sound conversation has an optional system turn and then pairs of a user and an
assistant turn.  Faulty ones are brought into that form by deleting turns, giving
them another role and inserting empty ones.  The least costs from every turn to the
end leave a graph of optimal edits.  Of its paths the one whose edits read first
in alphabetical order is taken: edits are ranked by the next 1, 2, 4, ... letters
that follow them, each ranking and its pointers made from two steps of the one before,
and the same pointers then list the path.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACE = " \t\n\v\f\r"
# Places between turns: at the start, after a system turn, after a user turn, after an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = np.array([_USER, _USER, _ASSISTANT, _USER])  # where a turn of the role that is due leads
_KEEP = {"s": [_SYSTEM, -1, -1, -1], "u": [_USER, _USER, -1, _USER], "a": [-1, -1, _ASSISTANT, -1]}
_LETTERS = np.frombuffer(b"DIKR", "S1")  # delete, insert, keep, another role, in alphabetical order
_DELETE, _INSERT, _KEPT, _REROLE = range(4)
_COSTS = {_DELETE: 2, _INSERT: 5, _KEPT: 0, _REROLE: 1}
_TRUNCATED = 5
_FAR = 1 << 40

_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_TURN = pa.struct([("role", pa.string()), ("text", pa.string())])


class Edits(NamedTuple):
    """Optimal edits: the node each starts from, the node it leads to, and what it does."""

    source: np.ndarray
    target: np.ndarray
    kind: np.ndarray


def optimal_edits(keep: np.ndarray, unusable: np.ndarray, truncated: np.ndarray,
                  bounds: np.ndarray) -> tuple[np.ndarray, Edits]:
    """Least cost from every node to its conversation's end, and the edits on cheapest paths.

    Conversation i has the turns ``bounds[i]`` to ``bounds[i + 1] - 1``; ``keep``
    has, per turn and place, where the turn leads if it stays (-1: it can't).  A
    node is ``4 * (turn + i) + place``, so each conversation has a last row of
    nodes behind its turns.
    """
    lengths = np.diff(bounds)
    costs = np.full((bounds[-1] + len(lengths), 4), _FAR, np.int64)
    ends = bounds[1:] + np.arange(len(lengths))
    costs[ends] = [0, 2 * _COSTS[_INSERT], _COSTS[_INSERT], 0]
    turn_row = np.arange(bounds[-1]) + np.repeat(np.arange(len(lengths)), lengths)
    extra = np.where(unusable, _FAR, _TRUNCATED * truncated)
    longest_first = np.argsort(-lengths, kind="stable")
    active = np.searchsorted(-lengths[longest_first], -np.arange(1, lengths.max(initial=0) + 1), "right")

    def stay(turns: np.ndarray, after: np.ndarray) -> np.ndarray:
        kept = np.where(keep[turns] >= 0, np.take_along_axis(after, np.maximum(keep[turns], 0), 1), _FAR)
        return kept + extra[turns, None]

    def rerole(turns: np.ndarray, after: np.ndarray) -> np.ndarray:
        return after[:, _NEXT] + _COSTS[_REROLE] + extra[turns, None]

    for back, n in enumerate(active, 1):  # all conversations at once, from their ends
        which = longest_first[:n]
        turns, rows = bounds[which + 1] - back, ends[which] - back
        after = costs[rows + 1]
        here = np.minimum(np.minimum(stay(turns, after), rerole(turns, after)), after + _COSTS[_DELETE])
        for _ in range(2):  # an inserted turn, or a pair
            here = np.minimum(here, here[:, _NEXT] + _COSTS[_INSERT])
        costs[rows] = here

    turns, place = np.arange(bounds[-1]), np.arange(4)
    here, after = costs[turn_row], costs[turn_row + 1]
    nodes, following = 4 * turn_row[:, None] + place, 4 * (turn_row[:, None] + 1)
    every = np.arange(len(costs))[:, None] * 4
    choices = [
        (here == stay(turns, after), nodes, following + keep, _KEPT),
        (here == rerole(turns, after), nodes, following + _NEXT, _REROLE),
        (here == after + _COSTS[_DELETE], nodes, following + place, _DELETE),
        (costs == costs[:, _NEXT] + _COSTS[_INSERT], every + place, every + _NEXT, _INSERT),
    ]
    found = [(source[best], target[best], np.full(best.sum(), kind)) for best, source, target, kind in choices]
    return costs, Edits(*map(np.concatenate, zip(*found)))


def first_paths(edits: Edits, starts: np.ndarray, nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each start node's optimal paths the alphabetically first: its edits in order, and each path's bounds."""
    end = len(edits.kind)  # stands for the end of a path
    rank = np.append(edits.kind + 1, 0)

    def first_from(places: np.ndarray) -> np.ndarray:
        """The edit of the least rank that leaves each place, or the end."""
        order = np.lexsort((rank[:-1], edits.source))
        leaving = np.full(nodes, end)
        leaving[edits.source[order][::-1]] = order[::-1]
        return leaving[places]

    step = np.append(first_from(edits.target), end)
    steps, length = [step], np.append(np.ones(end, np.int64), 0)
    while (step != end).any():
        # Two steps of the ranking so far rank twice as many letters.
        length = length + length[step]
        _, rank = np.unique(rank * (end + 2) + rank[step], return_inverse=True)
        step = step[step]
        steps.append(step)
    begin = first_from(starts)
    bounds = np.concatenate([[0], np.cumsum(length[begin])])
    path = np.repeat(begin, length[begin])
    at = np.arange(len(path)) - np.repeat(bounds[:-1], length[begin])
    for power, step in enumerate(steps):
        move = at >> power & 1 == 1
        path[move] = step[path[move]]
    return path, bounds


def _repaired(conversations: list[tuple[object, list[tuple]]]) -> list[dict]:
    """One row for each conversation with its turns (turn, role, text) in order."""
    rows, keep, faults, bounds = [], [], [], [0]
    for conv_id, turns in conversations:
        seen, kinds = set(), []
        for _, role, text in turns:
            words = text.strip(_SPACE)
            kinds.append("blank" if not words else "duplicate" if (role, text) in seen
                         else "" if words[-1] in ".!?" else "truncated")
            seen.add((role, text))
        initials = [role[:1] for _, role, _ in turns]
        numbers = {turn for turn, _, _ in turns if turn is not None}
        rows.append({
            "conv_id": conv_id, "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            "blank": kinds.count("blank"), "duplicate": kinds.count("duplicate"), "truncated": kinds.count("truncated"),
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))})
        keep += [_KEEP.get(initial, [-1] * 4) for initial in initials]
        faults += kinds
        bounds.append(len(faults))
    kinds = np.array(faults, "U9")
    costs, edits = optimal_edits(np.array(keep, np.int64).reshape(-1, 4), np.isin(kinds, ["blank", "duplicate"]),
                                 kinds == "truncated", np.array(bounds))
    first_rows = np.array(bounds[:-1]) + np.arange(len(rows))
    path, parts = first_paths(edits, 4 * first_rows, 4 * len(costs))
    kinds, targets, sources = edits.kind[path], edits.target[path] % 4, edits.source[path] // 4
    for i, (row, (_, turns)) in enumerate(zip(rows, conversations)):
        part = slice(parts[i], parts[i + 1])
        repaired = []
        for kind, place, turn in zip(kinds[part].tolist(), targets[part].tolist(), (sources[part] - first_rows[i]).tolist()):
            due = "assistant" if place == _ASSISTANT else "user"
            if kind != _DELETE:
                repaired.append({"role": turns[turn][1] if kind == _KEPT else due,
                                 "text": "" if kind == _INSERT else turns[turn][2]})
        row |= {"cost": int(costs[first_rows[i], _START]), "audit": _LETTERS[kinds[part]].tobytes().decode(), "repaired": repaired}
    return rows


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (conv_id, turn, role, text) with its faults and its cheapest repair.

    Turns count in the order of ``turn``, nulls first, then role and text.  The
    first fault of a turn counts: ``blank`` (only white space), ``duplicate`` (role
    and text came before) or ``truncated`` (no full stop, exclamation or question
    mark at its end).  ``gaps`` is how many turn numbers are missing in between and
    ``illegal`` how many neighbours don't follow each other.

    ``repaired`` has the turns after the cheapest edits: a turn stays (K, 0), gets
    the role that is due (R, 1) or goes (D, 2, a must for blank and duplicate
    ones), and an empty turn is inserted (I, 5); a truncated turn that stays costs 5
    more.  ``audit`` has the letters of the edits; of equally cheap ones the
    alphabetically first is taken.  Roles count by their first letter.

    A null role or text counts as one space, and a null ``conv_id`` as one
    conversation; other columns are left out.  The turns of one conversation are
    in one task together, and a table without rows gives none.
    """
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[object, list[tuple]]] = []  # the last one may go on in the next batch
        schema = None
        for batch in batches:
            schema = pa.schema([batch.schema.field("conv_id"), *((name, pa.int64()) for name in _COUNTS),
                                ("audit", pa.string()), ("repaired", pa.list_(_TURN))])
            for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if not waiting or waiting[-1][0] != conv_id:
                    waiting.append((conv_id, []))
                waiting[-1][1].append(tuple(turn))
            if len(waiting) > 1:
                yield pa.RecordBatch.from_pylist(_repaired(waiting[:-1]), schema)
                del waiting[:-1]
        if waiting:
            yield pa.RecordBatch.from_pylist(_repaired(waiting), schema)

    whole = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(
        F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    schema = T.StructType([turns.schema["conv_id"], *(T.StructField(name, T.LongType()) for name in _COUNTS)])
    schema = schema.add("audit", "string").add(
        "repaired", T.ArrayType(T.StructType().add("role", "string").add("text", "string")))
    return (whole.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(repair, schema))
