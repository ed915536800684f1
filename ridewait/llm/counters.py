"""Count hashed features of a whole text column in a fixed number of counters."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ridewait.llm.words import slices

_SEGMENT = 1 << 14  # counters that travel in one row
_FAN_IN = 256  # arrays added up by one group
_ROW = "segment int, lane int, counts binary"


def _rows(segments, lane: int, arrays) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(segments, pa.int32()), pa.array([lane] * len(segments), pa.int32()),
         pa.array([a.astype(np.int64).tobytes() for a in arrays], pa.binary())],
        names=["segment", "lane", "counts"])


def _add(table: pa.Table) -> pa.Table:
    total = 0
    for counts in table.column("counts"):
        total = total + np.frombuffer(counts.as_buffer(), np.int64)
    first = table.slice(0, 1).to_pylist()[0]
    return pa.Table.from_batches([_rows([first["segment"]], first["lane"] // _FAN_IN, [total])])


def count_hashes(texts: DataFrame, column: str, size: int, hashes: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """How often each value of ``hash % size`` occurs over all texts.

    ``hashes`` gives the 64-bit feature hashes of an Arrow array of texts.
    Every task keeps one array of counters and the arrays are added up in a
    tree, so the driver gets ``size`` numbers however large the table is.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for part in slices(batch, column):
                buckets = hashes(part.column(column)) % np.uint64(size)
                total += np.bincount(buckets.astype(np.int64), minlength=size)
        filled = [i for i in range(0, size, _SEGMENT) if total[i:i + _SEGMENT].any()]
        yield _rows([i // _SEGMENT for i in filled], TaskContext.get().partitionId() // _FAN_IN,
                    [total[i:i + _SEGMENT] for i in filled])

    sums = (texts.select(column).mapInArrow(count, _ROW)
            .groupBy("segment", "lane").applyInArrow(_add, _ROW)
            .groupBy("segment").applyInArrow(_add, _ROW))
    total = np.zeros(size, np.int64)
    for row in sums.collect():
        at = row.segment * _SEGMENT
        part = np.frombuffer(row.counts, np.int64)
        total[at:at + len(part)] = part
    return total
