"""Stretches of words that repeat with a fixed period, and texts without the repeats.

A run is a stretch in which words ``period`` apart are equal, no shorter period
does the same, and which no neighbouring word extends.  The scan goes through
the words once and keeps a match length for every open lag: a word that occurred
``lag`` words before adds one to it, and a lag that misses a word closes and
gives its run at once.

A frequent word has too many earlier occurrences to open a lag for each.  Only
the nearest earlier occurrence of the last 1, 2, 4, 8, ... words counts, and only
where it lies no further back than they are long and further than half of that.
No run gets lost by this: in a run with period p, the last p or more words
occurred p words before and nowhere nearer, or p would not be its smallest
period.  So every word has at most one lag for each power of two.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewait.llm.words import slices, with_columns


class Run(NamedTuple):
    """Words ``start`` to ``start + length - 1``, counted from 0, repeat every ``period`` words."""

    start: int
    length: int
    period: int


RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in Run._fields]))


def recurrences(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For windows of 1, 2, 4, ... words: where one ends that occurred a lag before, the lags, and its length."""
    at, numbers, size = np.arange(len(words)), words.astype(np.int64), 1
    while len(at):
        order = np.argsort(numbers, kind="stable")
        same = numbers[order[1:]] == numbers[order[:-1]]
        lag = at[order[1:]] - at[order[:-1]]
        near = same & (lag <= size) & (2 * lag > size)
        places = at[order[1:][near]]
        in_order = np.argsort(places)
        yield places[in_order], lag[near][in_order], size
        # Only windows that occur twice can be halves of longer ones that do.
        group = np.empty(len(at), np.int64)
        group[order] = np.cumsum(np.concatenate([[0], ~same]))
        twice = np.zeros(len(at), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        at, group = at[twice], group[twice]
        first = np.searchsorted(at, at - size)
        whole = at[np.minimum(first, len(at) - 1)] == at - size if len(at) else np.empty(0, bool)
        numbers = group[first[whole]] * (len(words) + 1) + group[whole]
        at, size = at[whole], 2 * size


def find_runs(words: np.ndarray, repeats: int = 4, least: int = 6) -> Iterator[Run]:
    """Runs of at least ``repeats`` periods and ``least`` words, as they end."""
    found = [np.concatenate(column) for column in zip(*(
        (places, lags, np.full(len(places), size)) for places, lags, size in recurrences(words)))] or [np.empty(0, int)] * 3
    order = np.argsort(found[0], kind="stable")
    matched: dict[int, tuple[int, int]] = {}  # of each open lag, the word that it matched last and its match length

    def closed(lag: int) -> Iterator[Run]:
        last, length = matched.pop(lag)
        if length + lag >= max(least, repeats * lag):
            yield Run(last + 1 - length - lag, length + lag, lag)

    for word, lag, size in zip(*(column[order].tolist() for column in found)):
        for missed in [other for other, (last, _) in matched.items() if last < word - 1]:
            yield from closed(missed)
        matched[lag] = word, matched[lag][1] + 1 if lag in matched else size
    for lag in list(matched):
        yield from closed(lag)


def _runs_of_texts(texts: list[str | None]) -> Iterator[tuple[list[Run], str]]:
    """Runs of each text by start and period, and the text without their repeats."""
    split = [(text or "").encode().split() for text in texts]
    seen: dict[bytes, int] = {}
    number = count(1)
    # A number of its own after each text keeps runs within it.
    words = np.fromiter(chain.from_iterable(
        chain(map(seen.setdefault, text, number), [next(number)]) for text in split), np.int64)
    bounds = np.cumsum([0, *(len(text) + 1 for text in split)])
    runs: list[list[Run]] = [[] for _ in texts]
    for run in find_runs(words):
        text = int(np.searchsorted(bounds, run.start, "right")) - 1
        runs[text].append(run._replace(start=run.start - int(bounds[text])))
    for text, found in zip(split, runs):
        if found:
            kept = np.ones(len(text), bool)
            for run in found:
                kept[run.start + run.period:run.start + run.length] = False
            text = [text[i] for i in np.flatnonzero(kept)]
        yield sorted(found, key=lambda run: (run.start, run.period)), b" ".join(text).decode()


def drop_loops(documents: DataFrame) -> DataFrame:
    """``documents`` with the runs of their ``text`` in ``runs`` and the text without repeats in ``collapsed``.

    Words are what ASCII white space separates.  A run has at least four periods
    and six words; ``collapsed`` keeps its first period, and joins all kept words
    by one space.  An empty or null text has no runs and an empty ``collapsed``.
    Columns of these two names are replaced, all others stay; every row, repeated
    ones too, gives one row.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                runs, collapsed = zip(*_runs_of_texts(part.column("text").to_pylist()))
                rows = pa.array([[run._asdict() for run in found] for found in runs],
                                pa.list_(pa.struct([(name, pa.int64()) for name in Run._fields])))
                yield with_columns(part, runs=rows, collapsed=pa.array(collapsed, pa.string()))

    kept = documents.select([F.col(f"`{c}`") for c in documents.columns if c not in ("runs", "collapsed")])
    return kept.mapInArrow(scan, T.StructType(list(kept.schema)).add("runs", RUNS).add("collapsed", "string"))
