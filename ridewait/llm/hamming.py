"""Exact nearest binary codes by incremental multi-index hashing.

Codes are cut into segments, and an index of each segment lists the codes by
the segment's bits.  Looking up a query's segments with up to r flipped bits
meets every code within ``segments * (r + 1) - 1`` bits.  The radius grows, one
segment after the other, until a query's k-th best distance is within what has
been covered.

Codes and queries are dealt out in blocks of bounded size; a task searches one
block of codes for one block of queries, and the best of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridewait.llm.tables import read_table, stored

_BITS = 64
_CODES = 1 << 21  # codes in a block
_QUERIES = 1 << 18  # queries in a block
_TOGETHER = 512  # queries that a task searches for at once
_LOOKUPS = 1 << 19  # places of an index looked up at once


def sign_codes(vectors: DataFrame, column: str) -> DataFrame:
    """``vectors`` with ``code``: a bit for each of the first 64 numbers, set if positive; null without numbers."""
    def shift_in(code, number):
        return F.shiftleft(code, 1).bitwiseOR(F.when(number > 0, F.lit(1)).otherwise(F.lit(0)).cast("long"))

    code = F.aggregate(F.slice(column, 1, _BITS), F.lit(0).cast("long"), shift_in)
    return vectors.withColumn("code", F.when(F.size(column) > 0, code))


class CodeIndex:
    """An index of distinct 64-bit codes by their segments.

    ``first`` orders codes at the same distance.
    """

    def __init__(self, codes: np.ndarray, first: np.ndarray):
        self.codes, self.first = codes, first
        count = max(3, round(_BITS / max(1.0, log2(max(2, len(codes))))))
        bounds = [_BITS * i // count for i in range(count + 1)]
        self._low = [np.uint64(low) for low in bounds[:-1]]
        self._width = [high - low for low, high in zip(bounds, bounds[1:])]
        self._mask = [np.uint64((1 << width) - 1) for width in self._width]
        self._order, self._start = [], []
        for segment in range(count):
            bits = self._bits(codes, segment)
            self._order.append(np.argsort(bits, kind="stable"))
            self._start.append(np.concatenate([[0], np.cumsum(np.bincount(bits, minlength=1 << self._width[segment]))]))

    def _bits(self, codes: np.ndarray, segment: int) -> np.ndarray:
        return (codes >> self._low[segment] & self._mask[segment]).astype(np.int64)

    def _meet(self, queries: np.ndarray, segment: int, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Queries, codes and distances of pairs that no smaller radius or earlier segment has met."""
        flips = np.array([sum(1 << b for b in bits) for bits in combinations(range(self._width[segment]), radius)], np.int64)
        bits, start = self._bits(queries, segment), self._start[segment]
        step = max(1, _LOOKUPS // len(queries))
        for at in range(0, len(flips), step):
            places = (bits[:, None] ^ flips[None, at:at + step]).ravel()
            found = start[places + 1] - start[places]
            hit = np.flatnonzero(found)
            found, begin = found[hit], start[places[hit]]
            query = np.repeat(hit // len(flips[at:at + step]), found)
            within = np.arange(len(query)) - np.repeat(np.cumsum(found) - found, found)
            code = self._order[segment][np.repeat(begin, found) + within]
            apart = queries[query] ^ self.codes[code]
            new = np.ones(len(apart), bool)
            for other in range(len(self._width)):
                if other != segment:
                    flipped = np.bitwise_count(apart >> self._low[other] & self._mask[other])
                    new &= flipped > radius if other < segment else flipped >= radius
            yield query[new], code[new], np.bitwise_count(apart[new]).astype(np.int64)

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` nearest codes of every query: places of query and code, and their distance."""
        query = code = distance = np.empty(0, np.int64)
        limit = np.full(len(queries), _BITS)  # distance of the k-th best code met so far
        searching = np.arange(len(queries))
        for radius in range(max(self._width) + 1):
            for segment in range(len(self._width)):
                if radius <= self._width[segment]:
                    parts = [(query, code, distance)]
                    for q, c, d in self._meet(queries[searching], segment, radius):
                        q = searching[q]
                        near = d <= limit[q]
                        parts.append((q[near], c[near], d[near]))
                    query, code, distance = map(np.concatenate, zip(*parts))
                    order = np.lexsort((self.first[code], distance, query))
                    query, code, distance = query[order], code[order], distance[order]
                    place = np.arange(len(query)) - np.searchsorted(query, query)
                    last = place == k - 1
                    limit[query[last]] = distance[last]
                    query, code, distance = query[place < k], code[place < k], distance[place < k]
                met = np.bincount(query, minlength=len(queries)) == min(k, len(self.codes))
                covered = len(self._width) * radius + segment
                searching = searching[~(met & (limit <= covered))[searching]]
                if not len(searching):
                    return query, code, distance
        return query, code, distance


def _search(k: int):
    def search(codes: pa.Table, queries: pa.Table) -> pa.Table:
        asked = queries.column("query").to_numpy().view(np.uint64)
        found = []
        if len(codes) and len(asked):
            index = CodeIndex(codes.column("code").to_numpy().view(np.uint64), codes.column("first").to_numpy())
            for at in range(0, len(asked), _TOGETHER):
                query, code, distance = index.nearest(asked[at:at + _TOGETHER], k)
                found.append((asked[at + query], index.codes[code], distance, index.first[code]))
        columns = map(np.concatenate, zip(*found)) if found else [np.empty(0, np.int64)] * 4
        return pa.table(dict(zip(("query", "code", "distance", "first"), (c.view(np.int64) for c in columns))))
    return search


def _dealt(rows: DataFrame, code: str, own: str, blocks: int, other: str, others: int) -> DataFrame:
    """Every row in its own block, once for each block of the other side."""
    block: Column = F.pmod(F.xxhash64(code), F.lit(blocks)).cast("int")
    return rows.withColumn(own, block).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))


def nearest_codes(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each row of ``queries`` by Hamming distance.

    Both have ``vec_id`` and ``code``.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``distance``; of equal distances the smaller vec_id comes
    first.  A row is no neighbour of its own vec_id.  Rows with a null vec_id or
    code neither search nor are found; repeated rows count once.

    Equal codes are searched for once, and of each code only the k + 1 smallest
    vec_ids can be among the results, so copies don't multiply the work.
    """
    spark = vectors.sparkSession
    place = Window.partitionBy("code").orderBy("vec_id")
    members = stored(vectors.where("vec_id IS NOT NULL AND code IS NOT NULL").select("vec_id", "code").distinct()
                     .withColumn("place", F.row_number().over(place)).where(F.col("place") <= k + 1), "code-members")
    codes = members.where("place = 1").select("code", F.col("vec_id").alias("first"))
    asked = queries.where("vec_id IS NOT NULL AND code IS NOT NULL").select("vec_id", "code").distinct()
    wanted = stored(asked.select(F.col("code").alias("query")).distinct(), "asked-codes")
    code_blocks = max(spark.sparkContext.defaultParallelism, ceil(codes.count() / _CODES))
    query_blocks = max(1, ceil(wanted.count() / _QUERIES))
    # The k + 1 best rows, the query's own among them, have at most as many codes.
    found = (_dealt(codes, "code", "codes", code_blocks, "queries", query_blocks).groupBy("codes", "queries")
             .cogroup(_dealt(wanted, "query", "queries", query_blocks, "codes", code_blocks).groupBy("codes", "queries"))
             .applyInArrow(_search(k + 1), "query long, code long, distance long, first long"))
    best = Window.partitionBy("query").orderBy("distance", "first")
    found = (found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
             .select("query", "code", F.col("distance").cast("int").alias("distance")))
    rank = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    return (asked.select(F.col("vec_id").alias("query_id"), F.col("code").alias("query")).join(found, "query")
            .join(members.select("vec_id", "code"), "code").where("vec_id <> query_id")
            .withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "distance"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth embedding the ten others with the most similar signs."""
    vectors = sign_codes(read_table(spark, data_dir, "embeddings"), "embedding")
    return nearest_codes(vectors, vectors.where("vec_id % 20 = 0"))
