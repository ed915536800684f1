"""Exact Jaccard join of documents on word shingles, reported as connected groups.

Two texts link when their sets of word shingles have a Jaccard similarity of
at least ``similarity``.  The join never compares all texts of a group:

1. Equal sets collapse to one.
2. Every set lists its rarest shingles, as many as it takes for two similar
   sets to have one in common.  Sets of like size on one shingle's list form a
   class around its first member, the pivot.  Profiles, counts of a set's
   shingles in a few bins, tell which members can't be similar to any other.
3. A member is then described by its difference from the pivot, a small set.
   Sizes of differences decide its link with the pivot, and the difference of
   two members follows from the overlap of theirs.  Members that link with
   their pivot need no further comparison among themselves.
4. What remains is a T-occurrence search over the differences: each member
   without a link to the pivot looks for members whose difference shares
   enough values with its own (:class:`ridewait.llm.overlap.SetIndex`).
   Large classes are dealt out in blocks, a task for each pair of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewait.llm.components import connected_components
from ridewait.llm.counters import count_hashes
from ridewait.llm.overlap import SetIndex
from ridewait.llm.tables import read_table, stored
from ridewait.llm.words import hash_words, mix, shingles, slices

_COUNTERS = 1 << 18
_LEAST_BINS = 64  # of a profile; longer sets have a power of two times as many
_REFINED = 4096  # members up to which a class is split by profiles; larger ones go on as they are
_BLOCK_VALUES = 1 << 20  # values of differences in one block of a class


class _ShingleSets:
    """Sorted sets of shingle numbers whose order is rarest first.

    The upper 8 bits of a number tell how often the shingle's counter was hit,
    the lower 56 are its hash.  Counters only steer the order, which may be
    any as long as all texts have the same.
    """

    def __init__(self, size: int, counts: np.ndarray):
        self.size = size
        self.rarity = np.round(4 * np.log2(counts + 1.0)).astype(np.uint64) << np.uint64(56)

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        hashes, owners = shingles(hash_words(texts), self.size)
        if len(owners) > 1 and (owners[1:] < owners[:-1]).any():
            order = np.argsort(owners, kind="stable")
            hashes, owners = hashes[order], owners[order]
        numbers = self.rarity[(hashes % np.uint64(_COUNTERS)).astype(np.int64)] | (hashes >> np.uint64(8))
        bounds = np.searchsorted(owners, np.arange(len(texts) + 1))
        sets = []
        for a, b in zip(bounds[:-1], bounds[1:]):
            one = np.sort(numbers[a:b])
            sets.append(one[np.append(True, one[1:] != one[:-1])] if b > a else one)
        return sets


def _lists(sets: list[np.ndarray]) -> pa.Array:
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
    values = np.concatenate(sets).view(np.int64) if sets else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values))


def _profile(numbers: np.ndarray) -> bytes:
    """How many numbers fall in each bin, a byte each."""
    bins = _LEAST_BINS << max(0, (len(numbers) // (4 * _LEAST_BINS)).bit_length())
    counts = np.bincount((numbers % np.uint64(bins)).astype(np.int64), minlength=bins)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _folded(profile: bytes, bins: int) -> np.ndarray:
    """A profile with fewer bins, each the sum of those that fall together."""
    return np.frombuffer(profile, np.uint8).reshape(-1, bins).sum(axis=0, dtype=np.int32)


def _signatures(sets_of: _ShingleSets, similarity: tuple[int, int]):
    low, high = similarity

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = sets_of(part.column("text"))
                counts = np.array([len(s) for s in sets], np.int64)
                digests = [(int(mix(s).sum(dtype=np.uint64)), int(np.bitwise_xor.reduce(mix(s ^ np.uint64(high)))))
                           if len(s) else (0, 0) for s in sets]
                digests = np.array(digests, np.uint64).reshape(-1, 2).view(np.int64)
                listed = [s[:len(s) + (-len(s) * low // high) + 1] for s in sets]
                profiles = [_profile(s) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts), pa.array(digests[:, 0].copy()),
                     pa.array(digests[:, 1].copy()), pa.array(profiles, pa.binary()), _lists(listed)],
                    names=["doc_id", "n", "digest", "check", "profile", "listed"])
    return sign


class _Groups:
    """Disjoint groups of numbers that can be joined."""

    def __init__(self, size: int):
        self._above = list(range(size))

    def root(self, i: int) -> int:
        above = self._above
        while above[i] != i:
            above[i] = above[above[i]]
            i = above[i]
        return i

    def join(self, i: int, j: int) -> bool:
        """Join two groups; False if they are one."""
        i, j = self.root(i), self.root(j)
        self._above[max(i, j)] = min(i, j)
        return i != j


def _split_class(similarity: tuple[int, int]):
    """Smaller classes of the members that may be similar by their profiles.

    The bins' differences add up to no more than the difference of the sets.
    """
    low, high = similarity

    def split(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        ids, sizes = table.column("doc_id").to_numpy(), table.column("n").to_numpy()
        profiles = table.column("profile").to_pylist()
        bins = min(map(len, profiles))
        profiles = np.stack([_folded(profile, bins) for profile in profiles])
        groups = _Groups(len(ids))
        for i in range(len(ids) - 1):
            apart = np.abs(profiles[i + 1:] - profiles[i]).sum(axis=1)
            for j in np.flatnonzero((high + low) * apart <= (high - low) * (sizes[i + 1:] + sizes[i])):
                groups.join(i, i + 1 + int(j))
        pivots = ids[[groups.root(i) for i in range(len(ids))]] if len(ids) else ids
        return pa.table({"pivot": pivots[pivots != ids], "doc_id": ids[pivots != ids]})
    return split


def _whole_sets(sets_of: _ShingleSets):
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("is_pivot"), _lists(sets_of(part.column("text")))],
                    names=["doc_id", "is_pivot", "shingles"])
    return whole


def _search_blocks(similarity: tuple[int, int]):
    """Links between members of a pair of blocks, few enough to connect what is connected."""
    low, high = similarity

    def search(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        sizes = table.column("n").to_numpy()
        deltas = table.column("delta").combine_chunks()
        first = deltas.offsets.to_numpy() - deltas.offsets[0].as_py()
        values = deltas.flatten().to_numpy()
        side, apart = table.column("side").to_numpy(), table.column("apart").to_numpy(zero_copy_only=False)
        pivot_size = table.column("pivot_n")[0].as_py()
        need = (high + low) * np.diff(first) - (high - low) * sizes
        index = SetIndex(values, first)
        groups = _Groups(len(ids))
        links = []
        for i in np.flatnonzero(apart):
            least = -(-(need[i] - (high - low) * pivot_size) // (2 * (high + low)))
            found, shared = index.search(values[first[i]:first[i + 1]], max(1, int(least)))
            similar = 2 * (high + low) * shared >= need[i] + need[found]
            for j in found[similar & ((side[found] != side[i]) | (side[i] == 2))]:
                if groups.join(int(i), int(j)):
                    links.append((ids[i], ids[j]))
        links = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})
    return search


def _links(documents: DataFrame, sets: DataFrame, sets_of: _ShingleSets, similarity: tuple[int, int]) -> DataFrame:
    """Links that connect exactly the groups of similar sets, over one document of each set."""
    low, high = similarity
    listed = sets.select("doc_id", "n", F.explode("listed").alias("shingle"))
    shared = listed.groupBy("shingle").count().where("count > 1").select("shingle")
    size = F.floor(F.log("n") / math.log(high / low)).cast("int")  # similar sets are at most one step apart
    lists = stored(listed.join(shared, "shingle")
                   .select("shingle", "doc_id", F.explode(F.array(size, size + 1)).alias("size")), "near-lists")
    first = lists.groupBy("shingle", "size").agg(F.min("doc_id").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    classes = stored(lists.join(first.drop("n"), ["shingle", "size"]).select("pivot", "doc_id").distinct(), "near-classes")
    counts = classes.groupBy("pivot").agg(F.count("*").alias("members"))
    small = (classes.join(counts.where(F.col("members") <= _REFINED).select("pivot"), "pivot")
             .join(sets.select("doc_id", "n", "profile"), "doc_id")
             .groupBy("pivot").applyInArrow(_split_class(similarity), "pivot long, doc_id long"))
    large = classes.join(counts.where(F.col("members") > _REFINED).select("pivot"), "pivot").where("doc_id <> pivot")
    members = stored(small.unionByName(large).distinct(), "near-members")
    involved = (members.select("doc_id", F.lit(False).alias("is_pivot"))
                .union(members.select("pivot", F.lit(True))).groupBy("doc_id").agg(F.max("is_pivot").alias("is_pivot")))
    whole = stored(documents.join(involved, "doc_id").mapInArrow(
        _whole_sets(sets_of), "doc_id long, is_pivot boolean, shingles array<long>"), "near-sets")
    pivots = whole.where("is_pivot").select(F.col("doc_id").alias("pivot"), F.col("shingles").alias("pivot_shingles"))
    whole = whole.drop("is_pivot")
    n, pivot_n = F.size("shingles"), F.size("pivot_shingles")
    delta = F.concat(F.array_except("shingles", "pivot_shingles"), F.array_except("pivot_shingles", "shingles"))
    described = (members.join(whole, "doc_id").join(pivots, "pivot")
                 .select("pivot", "doc_id", n.cast("long").alias("n"), pivot_n.cast("long").alias("pivot_n"),
                         delta.alias("delta")))
    described = stored(described.withColumn(
        "apart", F.size("delta") * (high + low) > (F.col("n") + F.col("pivot_n")) * (high - low)), "near-differences")

    blocks = (described.groupBy("pivot")
              .agg(F.max("apart").alias("open"), F.count("*").alias("members"),
                   F.ceil(F.sum(F.size("delta") + 1) / _BLOCK_VALUES).cast("int").alias("blocks"))
              .where("open AND members > 1").select("pivot", "blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = (described.join(blocks, "pivot").withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("pivot", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     F.when(F.col("block") == F.col("other"), 2).otherwise((F.col("block") > F.col("other")).cast("int"))
                     .alias("side"), "doc_id", "n", "pivot_n", "delta", "apart"))
    searched = dealt.groupBy("pivot", "low", "high").applyInArrow(_search_blocks(similarity), "a long, b long")
    return described.where("NOT apart").select("doc_id", "pivot").union(searched)


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 5,
                          similarity: tuple[int, int] = (4, 5)) -> DataFrame:
    """Per row of ``documents`` its ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents link when the Jaccard similarity of their sets of
    ``shingle_words``-word runs is at least ``similarity``, a fraction given
    as (numerator, denominator).  ``component_id`` is the smallest doc_id
    reachable by links, the own one included.

    A text with fewer words is one shingle; a null text or one without words
    has none and links with nothing.  Rows that share a doc_id count as copies
    of one document; a row with a null doc_id is returned, belongs to the
    group of equal texts if there is one, and links nothing else.  Columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counts = count_hashes(documents, "text", _COUNTERS, lambda texts: shingles(hash_words(texts), shingle_words)[0])
    sets_of = _ShingleSets(shingle_words, counts)
    signed = stored(documents.mapInArrow(
        _signatures(sets_of, similarity),
        "doc_id long, n long, digest long, check long, profile binary, listed array<long>"), "near-signatures")
    sets = stored(signed.where("n > 0").groupBy("digest", "check")
                  .agg(F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ("n", "profile", "listed"))), "near-equal")
    groups = connected_components(_links(documents, sets.where("doc_id IS NOT NULL"), sets_of, similarity))
    component = (sets.select("digest", "check", F.col("doc_id").alias("node")).join(groups, "node", "left")
                 .select("digest", "check", F.coalesce("component", "node").alias("component")))
    return (signed.join(component, ["digest", "check"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ``documents`` that share nine tenths of their three-word runs."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=3, similarity=(9, 10))
