"""Token files: ids in byte planes, each compressed, with an index of the chunks.

Layout of a file, all numbers little-endian:

* chunks of ``CHUNK`` ids (the last may be shorter): the ids as unsigned 32-bit
  numbers, transposed so that all first bytes come first, then all second
  bytes and so on; each of these four planes is a zstandard frame;
* the index, a zstandard frame of int64 numbers: for every chunk its offset and
  the sizes of its planes, then the number of ids of every document;
* three int64 numbers: offset of the index, number of chunks, number of ids.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridewait.llm.files import new_file, open_random
from ridewait.llm.tables import read_table, stored
from ridewait.llm.words import slices
from ridewait.session import run_dir

CHUNK = 1 << 16
_CACHED = 1_000_000  # words whose ids a Python process remembers
# Characters that composing leaves as they are and that have one lower-case letter.
_PLAIN = re.compile(r"[\t-\r!-~\u00c0-\u012f\u0131-\u017f]*").fullmatch


class TokenWriter:
    """Writes documents' ids to an open file, a chunk at a time."""

    def __init__(self, file):
        self._file, self._press = file, zstandard.ZstdCompressor(3)
        self._waiting: list[np.ndarray] = []
        self._held = self._at = self.total = 0
        self._chunks: list[int] = []
        self._counts: list[np.ndarray] = []

    def add(self, ids: np.ndarray, counts: np.ndarray) -> None:
        """Append the ids of some documents, ``counts`` of each."""
        self._counts.append(np.asarray(counts, np.int64))
        self._waiting.append(ids.astype("<u4", copy=False))
        self._held += len(ids)
        self.total += len(ids)
        if self._held >= CHUNK:
            ids = np.concatenate(self._waiting)
            whole = len(ids) // CHUNK * CHUNK
            for at in range(0, whole, CHUNK):
                self._write(ids[at:at + CHUNK])
            self._waiting, self._held = [ids[whole:]], len(ids) - whole

    def _write(self, ids: np.ndarray) -> None:
        self._chunks.append(self._at)
        for plane in np.ascontiguousarray(ids.view(np.uint8).reshape(-1, 4).T):
            pressed = self._press.compress(plane.tobytes())
            self._file.write(pressed)
            self._chunks.append(len(pressed))
            self._at += len(pressed)

    def close(self) -> None:
        """Write what is left and the index."""
        if self._held:
            self._write(np.concatenate(self._waiting))
        index = np.concatenate([np.array(self._chunks, np.int64), *self._counts])
        self._file.write(self._press.compress(index.astype("<i8").tobytes()))
        self._file.write(np.array([self._at, len(self._chunks) // 5, self.total], "<i8").tobytes())


class TokenReader:
    """Reads documents' ids from a file."""

    def __init__(self, file):
        self._file, self._open = file, zstandard.ZstdDecompressor()
        size = file.size()
        file.seek(size - 24)
        at, chunks, self.total = np.frombuffer(file.read(24), "<i8").tolist()
        file.seek(at)
        index = np.frombuffer(self._open.decompress(file.read(size - 24 - at)), "<i8")
        self._chunks, self.counts = index[:5 * chunks].reshape(-1, 5), index[5 * chunks:]

    def chunk(self, number: int) -> np.ndarray:
        """The ids of one chunk."""
        offset, *sizes = self._chunks[number].tolist()
        self._file.seek(offset)
        planes = [np.frombuffer(self._open.decompress(self._file.read(size)), np.uint8) for size in sizes]
        return np.ascontiguousarray(np.stack(planes, axis=1)).view("<u4").ravel()

    def documents(self) -> Iterator[np.ndarray]:
        """The ids of every document in turn, with one chunk in memory besides them."""
        held, at = np.empty(0, "<u4"), 0
        chunks = iter(range(len(self._chunks)))
        for count in self.counts.tolist():
            parts = []
            while count > len(held) - at:
                parts.append(held[at:])
                count -= len(held) - at
                held, at = self.chunk(next(chunks)), 0
            parts.append(held[at:at + count])
            at += count
            yield np.concatenate(parts)


class WordEncoder:
    """Encodes with the tokenizers library, each distinct word and each distinct piece of a word once.

    For tokenizers that lower-case a text, cut it into pieces by one pattern
    and drop the rest, white space included.  Words of ASCII characters and
    composed Latin letters are cut here, by the pattern in the tokenizer's file,
    and the library encodes the pieces; all other words it gets whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._pieces_only = Tokenizer(self._tokenizer.model)
        self._pieces_only.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        cut = json.loads(self._tokenizer.pre_tokenizer.__getstate__())["pretokenizers"][0]
        self._pattern = regex.compile(cut["pattern"]["Regex"])
        self._added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._known: dict[str, bytes] = {}
        self._pieces: dict[str, bytes] = {}

    @staticmethod
    def _look_up(tokenizer, texts: list[str], known: dict[str, bytes]) -> None:
        for at in range(0, len(texts), 10_000):
            part = texts[at:at + 10_000]
            for text, found in zip(part, tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                known[text] = np.array(found.ids, "<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        """Find the ids of words not met before."""
        together = " ".join(words)
        added = [token for token in self._added if token in together]
        cut = {word: self._pattern.findall(word.lower()) for word in words
               if _PLAIN(word) and not (added and any(token in word for token in added))}
        if len(self._pieces) > _CACHED:
            self._pieces = {}
        self._look_up(self._pieces_only, list(set(chain.from_iterable(cut.values())).difference(self._pieces)), self._pieces)
        for word, pieces in cut.items():
            self._known[word] = b"".join(map(self._pieces.__getitem__, pieces))
        self._look_up(self._tokenizer, [word for word in words if word not in cut], self._known)

    def encode(self, texts: list[str], end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end``, and their number by text."""
        words = [text.split(" ") for text in texts]
        if len(self._known) > _CACHED:
            self._known = {}
        self._learn(set(chain.from_iterable(words)).difference(self._known))
        last = end.to_bytes(4, "little")
        encoded = [b"".join(map(self._known.__getitem__, text)) + last for text in words]
        return np.frombuffer(b"".join(encoded), "<u4"), np.array([len(e) // 4 for e in encoded], np.int64)


_encoders: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, kept with its words for later tasks of a Python process."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def write_token_files(documents: DataFrame, path: str, folder: str, end: int = 1) -> DataFrame:
    """Encode ``documents`` in ascending doc_id order into files below ``folder``.

    Returns a row per file: ``part``, its place in the order, ``path``, ``ids``,
    the number of ids, and ``doc_ids``.  Every text ends with the id ``end``; a
    null text is empty.  Rows with a null doc_id come first, rows that share one
    are ordered by text.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        name = f"{folder}/tokens-{part:06d}.bin"
        encoder, doc_ids = word_encoder(path), []
        with new_file(name) as file:
            writer = TokenWriter(file)
            for batch in batches:
                for some in slices(batch, "text"):
                    writer.add(*encoder.encode([t or "" for t in some.column("text").to_pylist()], end))
                    doc_ids.append(some.column("doc_id"))
            writer.close()
        ids = pa.concat_arrays(doc_ids) if doc_ids else pa.array([], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array([part]), pa.array([name]), pa.array([writer.total]),
             pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)],
            names=["part", "path", "ids", "doc_ids"])

    ordered = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    return stored(ordered.mapInArrow(write, "part long, path string, ids long, doc_ids array<long>"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document of the files ``doc_id``, ``start`` (ids of all before it), ``n_tokens`` and ``ids_crc32``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                path, start = batch.column("path")[row].as_py(), batch.column("start")[row].as_py()
                with open_random(path) as file:
                    reader = TokenReader(file)
                    sums = [zlib.crc32(ids.tobytes()) for ids in reader.documents()]
                    counts = reader.counts
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[row].values, pa.array(start + np.cumsum(counts) - counts),
                     pa.array(counts), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))
    placed = files.select("part", "path", "doc_ids").join(starts, "part")
    return (placed.repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "part")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written to token files in the 49,000-token lower-case vocabulary and read back."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_token_files(write_token_files(read_table(spark, data_dir, "documents"), path, run_dir(spark, "tokens")))
