"""Drop lines that documents repeat, also where only their variable fields differ.

Every line is sorted into a log-template tree of fixed depth: by its number of
words, then by its leading words.  Words with a digit are variable from the
start.  The rest of the line is cut into a few stretches; besides the template
with all of them fixed, the line fits one template for each stretch left open.
Lines that differ in one field thus meet in the template that leaves it open.
A stretch holds a field, not a sentence, so longer lines have the template with
all stretches fixed only.  Where a template would fix too few words to tell a
notice from rows of data, the line itself takes its place, so only equal lines
meet there.

A copied passage may be broken into several short lines.  So each line is also
paired with the next one, and pairs that an earlier document has too are joined
into runs, which count with all their words.

A template is only a hash, so counting templates is one aggregation with sums
per task, whatever line a third of the corpus repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridewait.llm.tables import read_table, stored
from ridewait.llm.words import hash_words, mix, slices

_LEADING = 2  # words that select the branch
_STRETCHES = 4
_FIELD = 6  # words that a stretch has at most
_LEAST_FIXED = 3  # words that a template fixes at least, and half of the line's
_DIGIT = np.zeros(256, np.int32)
_DIGIT[ord("0"):ord("9") + 1] = 1
_VARIABLE = np.uint64(0x7A3D5F0B19C2E847)
_STEPS = np.arange(_STRETCHES + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)


def _templates(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, line number, number of words and template hashes of every line with words."""
    words = hash_words(texts)
    n = len(words.hashes)
    if not n:
        return (np.empty(0, np.int64),) * 3 + (np.empty((0, _STRETCHES + 1), np.uint64),)
    digits = np.concatenate([[0], np.cumsum(_DIGIT[words.data])])
    variable = digits[words.end] > digits[words.start]
    hashes = np.where(variable, _VARIABLE, words.hashes)
    fixed = np.concatenate([[0], np.cumsum(~variable)])
    breaks = np.concatenate([[0], np.cumsum(words.data == 10)])
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    line = breaks[words.start] - breaks[words.bounds][owner]
    first = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (line[1:] != line[:-1])))
    last = np.append(first[1:], n)
    count = last - first
    place = np.arange(n) - np.repeat(first, count)
    steps = (place.astype(np.uint64) + np.uint64(1)) * _STEPS[1]
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(mix(hashes + steps), dtype=np.uint64, out=sums[1:])
    whole = sums[last] - sums[first]
    itself = mix(np.add.reduceat(mix(words.hashes + steps), first) ^ ~count.astype(np.uint64))
    least, held = np.maximum(_LEAST_FIXED, (count + 1) // 2), fixed[last] - fixed[first]
    templates = np.empty((len(first), _STRETCHES + 1), np.uint64)
    templates[:, 0] = np.where(held >= least, mix(whole ^ count.astype(np.uint64)), itself)
    rest = np.maximum(count - _LEADING, 0)
    for k in range(_STRETCHES):
        low = last - rest + rest * k // _STRETCHES
        high = last - rest + rest * (k + 1) // _STRETCHES
        open_stretch = whole - (sums[high] - sums[low])
        hashed = mix(open_stretch ^ (count.astype(np.uint64) + _STEPS[k + 1]))
        enough = held - (fixed[high] - fixed[low]) >= least
        templates[:, k + 1] = np.where((rest >= _STRETCHES) & (rest <= _STRETCHES * _FIELD) & enough, hashed, templates[:, 0])
    return owner[first], line[first], count, templates


def _fresh(owner: np.ndarray, templates: np.ndarray) -> np.ndarray:
    """Which template entries are the first of their kind in their text."""
    owners, flat = np.repeat(owner, templates.shape[1]), templates.ravel()
    order = np.lexsort((flat, owners))
    new = np.ones(len(flat), bool)
    new[1:] = (flat[order][1:] != flat[order][:-1]) | (owners[order][1:] != owners[order][:-1])
    fresh = np.empty(len(flat), bool)
    fresh[order] = new
    return fresh.reshape(templates.shape)


def _list_array(values: np.ndarray, keep: np.ndarray) -> pa.Array:
    bounds = np.concatenate([[0], np.cumsum(keep.sum(axis=1))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values[keep].view(np.int64)))


def _pairs(owner: np.ndarray, line: np.ndarray, count: np.ndarray, templates: np.ndarray) -> dict[str, pa.Array]:
    """Every line with the next one that has words: a hash of both, that line's number and its words; null after the last."""
    if not len(owner):
        return {name: pa.array([], kind) for name, kind in (("pair", pa.int64()), ("next", pa.int32()), ("next_words", pa.int64()))}
    last = np.append(owner[1:] != owner[:-1], True)
    both = mix(templates[:, 0] ^ mix(np.roll(templates[:, 0], -1) + _VARIABLE))
    return {"pair": pa.array(both.view(np.int64), mask=last), "next": pa.array(np.roll(line, -1), pa.int32(), mask=last),
            "next_words": pa.array(np.roll(count, -1), pa.int64(), mask=last)}


def _sort_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            owner, line, count, templates = _templates(part.column("text"))
            at = pa.array(owner, pa.int64())
            pairs = _pairs(owner, line, count, templates)
            differ = templates != templates[:, :1]
            differ[:, :1] = True
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(at), part.column("version").take(at), pa.array(line, pa.int32()),
                 pa.array(count, pa.int64()), _list_array(templates, differ),
                 _list_array(templates, _fresh(owner, templates)), *pairs.values()],
                names=["doc_id", "version", "line", "words", "templates", "fresh", *pairs])


def _copied_passages(lines: DataFrame, repeated_words: int) -> DataFrame:
    """Lines of runs that earlier documents have pair by pair, where a run has at least ``repeated_words`` words."""
    pairs = lines.where("pair IS NOT NULL").select("doc_id", "version", "line", "words", "pair", "next", "next_words")
    known = (pairs.groupBy("pair").agg(F.min("doc_id").alias("home"), F.max("doc_id").alias("last"))
             .where("home < last").select("pair", "home"))
    copied = (pairs.join(known, "pair").where("home < doc_id").drop("pair", "home")
              .dropDuplicates(["doc_id", "version", "line"]))
    in_order = Window.partitionBy("doc_id", "version").orderBy("line")
    begins = ~F.lag("next").over(in_order).eqNullSafe(F.col("line"))
    runs = copied.withColumn("begins", begins).withColumn("run", F.count_if("begins").over(in_order))
    words = F.sum(F.col("next_words") + F.when(F.col("begins"), F.col("words")).otherwise(0))
    return (runs.withColumn("total", words.over(Window.partitionBy("doc_id", "version", "run")))
            .where(F.col("total") >= repeated_words)
            .select("doc_id", "version", F.explode(F.array("line", "next")).alias("line")))


def drop_repeated_lines(documents: DataFrame, repeated_words: int = 50) -> DataFrame:
    """``documents`` without lines that an earlier document has, and ``dropped_lines``.

    A template recurs when its lines in documents after the first add up to at
    least ``repeated_words`` words: one copied passage of that length, or a
    short notice in many documents.  A run of neighbouring lines that earlier
    documents have in the same order recurs when it has that many words.  Its lines stay in the document with the
    smallest doc_id and go from the others.  Repeats within a document stay.

    Lines end with a line feed.  Lines without words never go.  A column
    ``n_chars`` is set to the new length.  Null and empty texts stay as they
    are, and so do rows with a null doc_id.
    """
    numbered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), "text")
    lines = stored(numbered.where("doc_id IS NOT NULL").mapInArrow(
        _sort_lines, "doc_id long, version long, line int, words long, templates array<long>, fresh array<long>, "
        "pair long, next int, next_words long"),
        "line-templates")
    recurring = (lines.select("doc_id", "words", F.explode("fresh").alias("template"))
                 .groupBy("template").agg(F.min("doc_id").alias("home"), F.count("*").alias("n"), F.max("words").alias("words"))
                 .where((F.col("n") > 1) & ((F.col("n") - 1) * F.col("words") >= repeated_words))
                 .select("template", "home"))
    dropped = (lines.select("doc_id", "version", "line", F.explode("templates").alias("template"))
               .join(recurring, "template").where("home < doc_id").select("doc_id", "version", "line")
               .unionByName(_copied_passages(lines, repeated_words))
               .groupBy("doc_id", "version").agg(F.collect_set("line").alias("gone"))
               .select(F.col("doc_id").alias("gone_id"), F.col("version").alias("gone_version"), "gone"))
    every = F.split(documents["text"], "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(every) - 1), dropped["gone"])
    text = F.when(dropped["gone"].isNull(), documents["text"]).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(every, i)), "\n"))
    cleaned = documents.join(dropped, (documents["doc_id"] == dropped["gone_id"]) & (F.xxhash64(documents["text"]) == dropped["gone_version"]), "left")
    columns = [text.alias("text") if c == "text" else documents[f"`{c}`"] for c in documents.columns if c != "dropped_lines"]
    result = cleaned.select(*columns, F.coalesce(F.size(dropped["gone"]), F.lit(0)).alias("dropped_lines"))
    if "n_chars" in documents.columns:
        result = result.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return result


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents' texts without lines that earlier documents have."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
