"""64-bit hashes of the words of Arrow text columns, computed batch-wise with numpy.

A word is a run of bytes other than separators, by default space and the
control characters 9 to 13; ``A`` to ``Z`` count as ``a`` to ``z``.  Two different words share a hash with
a chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLOCK = 1 << 20  # bytes hashed at once
_SLICE = 2 << 20  # bytes of text handed out at once, but for single longer texts
_ROUND = np.uint64(33)
_MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))
_BASE = 0x9E3779B97F4A7C15 | 1

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[32, 9, 10, 11, 12, 13]] = True
PUNCTUATION = WHITE_SPACE.copy()  # white space, control characters and all of ASCII but letters and digits
PUNCTUATION[[i for i in range(128) if not chr(i).isalnum()]] = True
_BYTE = np.random.default_rng(20250301).integers(1, 2**64, 256, dtype=np.uint64)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]


class Words(NamedTuple):
    """Words of several texts in order.

    Text i has the bytes ``data[bounds[i]:bounds[i + 1]]`` and the words
    ``first[i]`` to ``first[i + 1]``; ``start`` and ``end`` are places in ``data``.
    """

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    bounds: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    values = values ^ (values >> _ROUND)
    values = values * _MIX[0]
    values = values ^ (values >> _ROUND)
    values = values * _MIX[1]
    return values ^ (values >> _ROUND)


_powers = np.empty(0, np.uint64)
_inverse = np.empty(0, np.uint64)


def _grow_powers(n: int) -> None:
    global _powers, _inverse
    if len(_powers) < n:
        factors = np.full(n, _BASE, np.uint64)
        factors[0] = 1
        _powers = np.cumprod(factors, dtype=np.uint64)
        factors[1:] = pow(_BASE, -1, 2**64)
        _inverse = np.cumprod(factors, dtype=np.uint64)


def _hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    hashes = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        low = start[at]
        to = max(at + 1, int(np.searchsorted(end, low + _BLOCK, "right")))
        block = data[low : end[to - 1]]
        _grow_powers(max(_BLOCK, len(block)) + 1)
        sums = np.empty(len(block) + 1, np.uint64)
        sums[0] = 0
        np.cumsum(_BYTE[block] * _powers[: len(block)], dtype=np.uint64, out=sums[1:])
        first, last = start[at:to] - low, end[at:to] - low
        hashes[at:to] = (sums[last] - sums[first]) * _inverse[first]
        at = to
    return mix(hashes)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and text bounds of a string column; a null is an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def with_columns(batch: pa.RecordBatch, **columns) -> pa.RecordBatch:
    """The batch with columns added, or replaced where the name exists."""
    named = dict(zip(batch.schema.names, batch.columns)) | {k: pa.array(v) for k, v in columns.items()}
    return pa.RecordBatch.from_arrays(list(named.values()), names=list(named))


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with a few megabytes of text each, longer single texts alone."""
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    bounds = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    at = 0
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + _SLICE, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def hash_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Hash every word of every text; ``separators`` tells which bytes end a word."""
    data, bounds = text_buffers(texts)
    word = ~separators[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    ends = np.zeros(len(data) + 1, bool)
    ends[1:] = word
    ends[1:-1] &= ~word[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    begins[inner] = word[inner]
    ends[inner] |= word[inner - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    return Words(_hash_spans(data, start, end), np.searchsorted(start, bounds), start, end, data, bounds)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of ``size`` words, and the text each belongs to.

    A text with fewer words, but at least one, has its whole sequence as the
    only run; a text without words has none.
    """
    counts = np.diff(words.first)
    n = len(words.hashes)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        factor = np.uint64(pow(_BASE, 2 * k + 3, 2**64))
        total[: max(0, n - k)] += words.hashes[k:] * factor
    owner = np.repeat(np.arange(len(counts)), counts)
    left = words.first[1:][owner] - np.arange(n)
    full = left >= size
    hashes, owners = mix(total[full]), owner[full]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = []
        for i in short:
            value = np.uint64(counts[i])
            for word in words.hashes[words.first[i] : words.first[i + 1]]:
                value = mix(np.array([value ^ word], np.uint64))[0]
            whole.append(value)
        hashes = np.concatenate([hashes, np.array(whole, np.uint64)])
        owners = np.concatenate([owners, short])
    return hashes, owners
