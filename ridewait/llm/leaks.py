"""Find passages of benchmark items in documents, also edited or paraphrased ones.

A passage counts by how well its words align with the item (Smith-Waterman),
which scores copies with words replaced, added or left out.  An alignment that
scores enough matches a known number of the item's words, and so at least a few of
its rarest ones, however the edits are spread.  Only where a document has these
few at about the right distances are its words aligned, so the search finds all
that aligning every document with every item would find.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewait.llm.counters import count_hashes
from ridewait.llm.tables import read_table
from ridewait.llm.words import PUNCTUATION, Words, hash_words, slices

_SHARED = 3  # words that a passage has in common with an item at least
_RARE = 4  # rare words of an item that lead to an alignment, fewer for short items
_BLOCK_CHARS = 1_000_000  # benchmark text searched for at once
_FILTER = 1 << 20
_MATCH, _MISMATCH, _GAP = 2, -1, -1


class _Lookup:
    """Positions of 64-bit values in a sorted array, quick to say no."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self._seen = np.zeros(_FILTER, bool)
        self._seen[(values % np.uint64(_FILTER)).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indices of the hashes that are among the values, and their places there."""
        at = np.flatnonzero(self._seen[(hashes & np.uint64(_FILTER - 1)).astype(np.int64)])
        place = np.minimum(np.searchsorted(self.values, hashes[at]), len(self.values) - 1)
        same = self.values[place] == hashes[at]
        return at[same], place[same]


class _Items:
    """Benchmark items of one block: their words, and the rare ones with their places."""

    def __init__(self, ids: list[int], texts: list[str], least: float):
        self.ids = np.array(ids, np.int64)
        words = hash_words(pa.array(texts, pa.string()), PUNCTUATION)
        self.words, self.first = words.hashes, words.first
        self.distinct = np.unique(self.words)
        self.sorted = self.words[np.lexsort((self.words, np.repeat(np.arange(len(ids)), np.diff(self.first))))]
        length = np.diff(self.first)
        #: Alignment score that counts as a match; no two shared words reach it.
        self.needed = np.maximum(np.ceil(2 * length * least - 1e-9).astype(np.int64), _MATCH * (_SHARED - 1) + 1)
        self.shared = -(-self.needed // _MATCH)
        self.rare = np.minimum(self.shared, _RARE)
        #: Words that a matching passage may have more than the item, or less.
        self.slack = np.maximum(_MATCH * length - self.needed, 0)

    def choose_seeds(self, counts: np.ndarray) -> None:
        """Keep so many of each item's rarest words that every match has ``rare`` of them."""
        length = np.diff(self.first)
        item = np.repeat(np.arange(len(self.ids)), length)
        order = np.lexsort((counts[np.searchsorted(self.distinct, self.words)], item))
        rank = np.arange(len(order)) - self.first[item]
        chosen = order[(rank < (length - self.shared + self.rare)[item]) & (length >= _SHARED)[item]]
        chosen = chosen[np.argsort(self.words[chosen], kind="stable")]
        self.seed_item, self.seed_place = item[chosen], chosen - self.first[item[chosen]]
        self.seeds, at = np.unique(self.words[chosen], return_index=True)
        self.seed_bounds = np.append(at, len(chosen))


def align(item: np.ndarray, passage: np.ndarray) -> float:
    """Best local alignment of two word sequences as a share of the item's perfect score."""
    columns = np.arange(len(passage) + 1) * -_GAP
    above = np.zeros(len(passage) + 1, np.int64)
    best = 0
    for word in item:
        row = np.maximum(above + _GAP, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(passage == word, _MATCH, _MISMATCH))
        above = np.maximum.accumulate(row + columns) - columns
        best = max(best, int(above.max()))
    return best / (_MATCH * len(item))


def _most(shared: np.ndarray) -> int:
    """A score that no alignment exceeds, by which words of the passage the item has: others cost at least a mismatch."""
    sums = np.concatenate([[0], np.cumsum(np.where(shared, _MATCH, _MISMATCH))])
    return int((sums - np.minimum.accumulate(sums)).max())


def _candidates(items: _Items, lookup: _Lookup, words: Words) -> Iterator[tuple[int, int, int, int]]:
    """Text, item, and first and last word of all stretches that may hold a match."""
    at, seed = lookup.find(words.hashes)
    uses = np.diff(items.seed_bounds)[seed]
    use = np.arange(uses.sum()) + np.repeat(items.seed_bounds[seed] - np.cumsum(uses) + uses, uses)
    at, item = np.repeat(at, uses), items.seed_item[use]
    begin = at - items.seed_place[use]
    text = np.searchsorted(words.first, at, "right") - 1
    order = np.lexsort((begin, text * len(items.ids) + item))
    begin, item, text = begin[order], item[order], text[order]
    last = np.arange(len(item)) + items.rare[item] - 1
    near = np.flatnonzero(last < len(item))
    last = last[near]
    near = near[(item[last] == item[near]) & (text[last] == text[near]) & (begin[last] - begin[near] <= items.slack[item[near]])]
    if not len(near):
        return
    begin, item, text = begin[near], item[near], text[near]
    slack = items.slack[item]
    low = np.maximum(begin - slack, words.first[text])
    high = np.minimum(begin + np.diff(items.first)[item] + 2 * slack, words.first[text + 1])
    new = np.append(True, (item[1:] != item[:-1]) | (text[1:] != text[:-1]) | (low[1:] > high[:-1]))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(new)) - 1
    yield from zip(text[first].tolist(), item[first].tolist(), low[first].tolist(), high[last].tolist())


def _matches(items: _Items, lookup: _Lookup):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = hash_words(part.column("text"), PUNCTUATION)
                best: dict[tuple[int, int], float] = {}
                for document, item, low, high in _candidates(items, lookup, words):
                    own, passage = items.words[items.first[item]:items.first[item + 1]], words.hashes[low:high]
                    ordered = items.sorted[items.first[item]:items.first[item + 1]]
                    if _most(ordered[ordered.searchsorted(passage, "right") - 1] == passage) < items.needed[item]:
                        continue
                    score = align(own, passage)
                    if score * _MATCH * len(own) >= items.needed[item] - 0.5:
                        best[document, item] = max(score, best.get((document, item), 0))
                found = list(best)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array([d for d, _ in found], pa.int64())),
                     pa.array([int(items.ids[i]) for _, i in found], pa.int64()),
                     pa.array([best[pair] for pair in found], pa.float64())],
                    names=["doc_id", "item_id", "similarity"])
    return search


def find_leaks(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.5) -> DataFrame:
    """``doc_id``, ``item_id`` and ``similarity`` of documents that hold a benchmark item.

    ``similarity`` is the alignment score as a share of that of an unedited
    copy.  Case and punctuation don't count.  The benchmark is searched for in
    blocks of bounded size, each against all documents, so it may be of any
    size.  A match shares three words with the item at least, so shorter items
    match nothing, and neither do null texts; a row
    of ``documents`` is returned once for each item it holds, repeated rows
    each for themselves.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = (benchmark.where("item_id IS NOT NULL AND text IS NOT NULL")
             .select(F.col("item_id").cast("long").alias("item_id"), "text").distinct())
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // _BLOCK_CHARS
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        held = _Items([r.item_id for r in rows], [r.text for r in rows], similarity)
        if not len(held.distinct):
            continue
        every = _Lookup(held.distinct)

        def places(texts: pa.Array, every: _Lookup = every) -> np.ndarray:
            return every.find(hash_words(texts, PUNCTUATION).hashes)[1].astype(np.uint64)

        held.choose_seeds(count_hashes(documents, "text", len(held.distinct), places))
        if len(held.seeds):
            found.append(documents.mapInArrow(_matches(held, _Lookup(held.seeds)),
                                              "doc_id long, item_id long, similarity double"))
    if not found:
        return documents.sparkSession.createDataFrame([], "doc_id long, item_id long, similarity double")
    return reduce(DataFrame.union, found)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
