"""SentencePiece ids of whole texts, segmenting each distinct word once.

SentencePiece writes a space as a marker in front of the word after it.  Where
no piece of the vocabulary has a marker behind another character, no piece
reaches over the start of a word, so a word with its markers has the same ids
wherever it stands.  Each block of texts becomes a table of its distinct marked
words; the library segments that table, and the position of each word in the
text joins the ids back.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from ridewait.llm.tables import read_table
from ridewait.llm.words import slices, with_columns

MARKER = "▁"
_MARKED_WORD = re.compile(" +[^ ]*")


@lru_cache(maxsize=4)
def word_segmenter(path: str) -> SentencePieceProcessor:
    """The model at ``path``, once in each Python process.

    Only models that keep white space as it is and whose pieces don't reach
    over the start of a word will do; others raise a ``ValueError``.
    """
    model = SentencePieceProcessor(model_file=path)
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    if any(MARKER in piece.lstrip(MARKER) for piece in pieces):
        raise ValueError(f"{path} has pieces that reach over the start of a word")
    for text in ("  a  b ", "ﬁ\tÁ\n"):
        if "".join(model.encode(text, out_type=str)[:3])[:1] != MARKER or model.decode(model.encode(text)) != text:
            raise ValueError(f"{path} changes texts before it splits them")
    return model


def marked_words(text: str) -> list[str]:
    """The words of a text, each with the spaces before it; the text itself gets one space in front."""
    return _MARKED_WORD.findall(" " + text.replace(MARKER, " ")) if text else []


def segment(texts: list[str], model: SentencePieceProcessor) -> pa.ListArray:
    """Ids of every text and the end id."""
    words = [marked_words(text) for text in texts]
    places = pa.array(chain.from_iterable(words), pa.large_string()).dictionary_encode()
    distinct = [word[1:] for word in places.dictionary.to_pylist()]  # the library sets the first marker itself
    found = [ids or [model.piece_to_id(MARKER)] for ids in model.encode(distinct, num_threads=1)] + [[model.eos_id()]]
    starts = np.cumsum([0, *map(len, found)], dtype=np.int64)
    flat = np.fromiter(chain.from_iterable(found), np.int32, starts[-1])
    table = pa.LargeListArray.from_arrays(pa.array(starts), pa.array(flat))
    ends = np.cumsum([len(w) for w in words], dtype=np.int64)
    order = np.insert(places.indices.to_numpy(), ends, len(distinct))
    ids = table.take(pa.array(order))
    bounds = ids.offsets.to_numpy()[np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])]
    return pa.ListArray.from_arrays(pa.array(bounds - bounds[0], pa.int32()), ids.flatten())


def encode_words(documents: DataFrame, path: str) -> DataFrame:
    """``documents`` with the ids of ``text`` under the model at ``path`` in the column ``ids``.

    Every row, repeated ones too, ends with the model's end id; an empty or
    null text has no other id.  A column ``ids`` that is there already is
    replaced, all others stay.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = word_segmenter(path)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [text or "" for text in part.column("text").to_pylist()]
                yield with_columns(part, ids=segment(texts, model))

    kept = documents.select([F.col(f"`{c}`") for c in documents.columns if c != "ids"])
    return kept.mapInArrow(encode, T.StructType(list(kept.schema)).add("ids", T.ArrayType(T.IntegerType())))


def decode_words(tokens: DataFrame, path: str) -> DataFrame:
    """``tokens`` with the text of ``ids`` in the column ``text``; null ids give an empty text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = word_segmenter(path)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = [model.decode(ids) if ids else "" for ids in part.column("ids").to_pylist()]
                yield with_columns(part, text=pa.array(texts, pa.string()))

    kept = tokens.select([F.col(f"`{c}`") for c in tokens.columns if c != "text"])
    return kept.mapInArrow(decode, T.StructType(list(kept.schema)).add("text", T.StringType()))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents under the 32,000-piece vocabulary, and of their decoded texts.

    Reads the model from the folder that the environment variable
    ``TOKENIZER_DIR`` names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokens = encode_words(read_table(spark, data_dir, "documents").select("doc_id", "text"), path)
    return decode_words(tokens, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("text"), 256).alias("decoded_sha256"))
