"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

A byte-pair encoding of a prefix is fixed by its last token alone: of all
tokens that end there, exactly one may follow the last token of the prefix
before it.  An automaton over the vocabulary finds the tokens that end at each
byte, a test on pairs picks the right one, and following the stored tokens
back from the end gives the ids without replaying any merges of the text.
"""

from __future__ import annotations

import hashlib
import json
import os
import sys
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewait.llm.tables import read_table
from ridewait.llm.words import slices, with_columns

#: How byte-level vocabularies split a text before merging; merges never cross these pieces.
_PIECE = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
          r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
_WORDS = 100_000  # words whose ids a Python process remembers, twice: up to 40 MB
_PAIRS = 250_000  # pairs of tokens that it remembers: up to 30 MB


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable}
    return letters | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}


class BytePairEncoder:
    """Encodes and decodes like the tokenizer file ``path`` (byte-level BPE without normalisation).

    Strings of special tokens in a text become their ids; nothing is added,
    cut or padded.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["model"]["type"] != "BPE" or spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("only byte-level BPE files without normaliser are supported")
        letters = _byte_letters()
        self._ids = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
        self._bytes = {i: token for token, i in self._ids.items()}
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        pairs = [tuple(self._ids[bytes(letters[c] for c in part)] for part in pair) for pair in merges]
        self._ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self._made = {self._ids[self._bytes[a] + self._bytes[b]]: (a, b, rank)
                      for rank, (a, b) in reversed([*enumerate(pairs)])}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = special
        self._bytes |= {i: text.encode() for text, i in special.items()}
        self._split = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self._pieces = regex.compile(_PIECE)
        self._endings = ahocorasick.Automaton()
        for token, i in self._ids.items():
            self._endings.add_word(token.decode("latin-1"), (len(token), i))
        self._endings.make_automaton()
        self._numbers = {i: str(i) for i in self._bytes}
        self.forget()

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Parts that end (side 1) or begin (side 0) a token, from its single byte up, with the rank that ends each."""
        at, edge, rank = (token, side), [], float("inf")
        while True:
            edge.append((token, rank))
            if token not in self._made:
                self._edges[at] = edge[::-1]
                return self._edges[at]
            token, rank = self._made[token][side], self._made[token][2]

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether no merge joins the two tokens' bytes while they are built."""
        a, b = (self._edges.get(part) or self._edge(*part) for part in ((left, 1), (right, 0)))
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = a[i], b[j]
            across = self._ranks.get((x, y))
            if across is not None and across < x_ends and across <= y_ends:
                return False
            if x_ends == y_ends == float("inf"):
                return True
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def _follows(self, pair: int) -> bool:
        """Whether the right token of a pair not yet remembered may follow the left one."""
        if len(self._fits) >= _PAIRS:
            self._fits.clear()
        fits = self._fits[pair] = self._may_follow(pair >> 32, pair & 0xFFFFFFFF)
        return fits

    def forget(self) -> None:
        """Free the memory of remembered words."""
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._fits: dict[int, bool] = {}
        self._edges: dict[tuple[int, int], list[tuple[int, float]]] = {}

    def _encode_piece(self, piece: bytes) -> bytes:
        """Ids of a text that the vocabulary does not split further before merging, four bytes each."""
        whole = self._ids.get(piece)
        if whole is not None:
            return whole.to_bytes(4, sys.byteorder)
        last = [-1] * (len(piece) + 1)
        known = self._fits.get
        for end, (length, token) in self._endings.iter(piece.decode("latin-1")):
            end += 1
            if last[end] < 0:
                start = end - length
                before = last[start]
                if not start or before >= 0 and (
                        self._follows(pair) if (fits := known(pair := before << 32 | token)) is None else fits):
                    last[end] = token
        ids, end = [], len(piece)
        while end:
            ids.append(last[end])
            end -= len(self._bytes[last[end]])
        return array("I", reversed(ids)).tobytes()

    def _remember(self, word: str, ids: bytes) -> None:
        if len(self._known) >= _WORDS:
            self._known, self._older = {}, self._known
        self._known[word] = ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text."""
        ids = []
        for k, part in enumerate(self._split.split(text) if self._split else [text]):
            if k % 2:
                ids.append(self._special[part].to_bytes(4, sys.byteorder))
            elif part:
                ids.append(self._encode_pieces(part))
        return np.frombuffer(b"".join(ids), np.uint32)

    def _encode_pieces(self, text: str) -> bytes:
        """Ids of a text without special tokens: each piece that isn't remembered is encoded once."""
        pieces = self._pieces.findall(text)
        found = list(map(self._known.get, pieces))
        at = -1
        while True:
            try:
                at = found.index(None, at + 1)
            except ValueError:
                return b"".join(found)
            piece = pieces[at]
            found[at] = self._known.get(piece) or self._older.get(piece) or self._encode_piece(piece.encode())
            if len(piece) < 32:
                self._remember(piece, found[at])

    def decode(self, ids: list[int]) -> str:
        """The text of ids, special tokens included."""
        return b"".join(map(self._bytes.__getitem__, ids)).decode("utf-8", "replace")

    def number_text(self, ids: list[int]) -> str:
        """The ids in decimal, joined by commas."""
        return ",".join(map(self._numbers.__getitem__, ids))


_encoders: dict[str, BytePairEncoder] = {}


def encoder(path: str) -> BytePairEncoder:
    """The encoder of a tokenizer file, loaded once in each Python process."""
    if path not in _encoders:
        _encoders[path] = BytePairEncoder(path)
    return _encoders[path]


def encode_documents(documents: DataFrame, path: str) -> DataFrame:
    """``documents`` with their token ids in the column ``ids``; a null text has none."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                ids = [encoder(path).encode(text or "") for text in part.column("text").to_pylist()]
                bounds = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                flat = np.concatenate(ids).astype(np.int32)
                yield with_columns(part, ids=pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat)))
        encoder(path).forget()

    kept = documents.select([F.col(f"`{c}`") for c in documents.columns if c != "ids"])
    return kept.mapInArrow(encode, T.StructType(list(kept.schema)).add("ids", T.ArrayType(T.IntegerType())))


def check_tokens(documents: DataFrame, path: str) -> DataFrame:
    """Encode and decode every text and return digests of both.

    Per row ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by commas) and ``decoded_sha256`` (of the decoded text in UTF-8).  A null
    text counts as empty.
    """
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(path)
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for text in part.column("text").to_pylist():
                    ids = bpe.encode(text or "").tolist()
                    rows.append((len(ids), digest(bpe.number_text(ids)), digest(bpe.decode(ids))))
                counts, encoded, decoded = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(encoded), pa.array(decoded)],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
        bpe.forget()

    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        check, T.StructType([documents.schema["doc_id"]])
        .add("n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents under the 50,000-token byte-level vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return check_tokens(read_table(spark, data_dir, "documents"), path)
