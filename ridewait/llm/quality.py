"""Select good documents by importance resampling.

Hashed words and word pairs are counted in documents labelled as good (the
target) and in the whole corpus (the raw text).  A document's weight is how
much likelier the target model makes its words than the raw model, and a
Gumbel top-k draws documents in proportion to their weights without
replacement: the k largest sums of log weight and Gumbel noise.

A few insults hardly change what a long text reads like, so toxic documents are
told by their most telling word instead: the one that labelled toxic documents
hold most often compared to the others.  They are never drawn.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewait.llm.counters import count_hashes
from ridewait.llm.tables import read_table, stored
from ridewait.llm.words import PUNCTUATION, hash_words, shingles, slices, with_columns

_COUNTERS = 1 << 18
_SMOOTHING = 0.1  # raw counts mixed into the target model, per counter
_PASSAGE = 30  # features that every document stands for; more would leave no chance to texts just below the others
_SHORT = 50  # features by which short texts are drawn towards weight 0
_BINS = 4096
_HOLDERS = 1 << 20  # counters of documents that hold a word, two for each word


def _features(texts: pa.Array) -> np.ndarray:
    words = hash_words(texts)
    return np.concatenate([words.hashes, shingles(words, 2)[0]])


def _log_ratio(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    raw_share = (raw + 1.0) / (raw.sum() + len(raw))
    smoothing = _SMOOTHING * len(raw)
    return np.log((target + smoothing * raw_share) / (target.sum() + smoothing) / raw_share)


def weigh(documents: DataFrame, ratio: np.ndarray, allowed: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """``documents`` whose texts are ``allowed``, with a column ``log_weight``; texts without words weigh 0.

    The weight is the mean log ratio of a text's words and word pairs, as of a
    passage of fixed length, so neither long nor short texts are favoured.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                part = part.filter(pa.array(allowed(part.column("text"))))
                if not len(part):
                    continue
                words = hash_words(part.column("text"))
                pairs, owners = shingles(words, 2)
                counts = np.diff(words.first)
                owners = np.concatenate([np.repeat(np.arange(len(part)), counts), owners])
                buckets = (np.concatenate([words.hashes, pairs]) % np.uint64(len(ratio))).astype(np.int64)
                total = np.bincount(owners, ratio[buckets], len(part))
                features = np.bincount(owners, minlength=len(part))
                yield with_columns(part, log_weight=_PASSAGE * total / (features + _SHORT))

    schema = T.StructType([f for f in documents.schema if f.name != "log_weight"]).add("log_weight", "double")
    ordered = documents.select([F.col(f"`{c}`") for c in documents.columns if c != "log_weight"])
    return ordered.mapInArrow(score, schema)


def _places(hashes: np.ndarray) -> np.ndarray:
    """Two counters of each word; hardly any two words share both."""
    half = np.uint64(_HOLDERS // 2)
    return np.stack([hashes % half, half + (hashes >> np.uint64(40)) % half])


def _held(texts: pa.Array) -> np.ndarray:
    words = hash_words(texts, PUNCTUATION)
    owners = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(words.first))
    return np.unique(owners * np.uint64(_HOLDERS) + _places(words.hashes))


def _toxicity(texts: pa.Array, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Log odds of each text's most telling word, 0 at least, by how many toxic and clean documents hold it."""
    words = hash_words(texts, PUNCTUATION)
    places = _places(words.hashes).astype(np.int64)
    odds = np.log((toxic[places].min(axis=0) + 0.5) / (clean[places].min(axis=0) + 0.5))
    highest = np.zeros(len(texts))
    np.maximum.at(highest, np.repeat(np.arange(len(texts)), np.diff(words.first)), odds)
    return highest


def _cut(weights: np.ndarray, good: np.ndarray, care: float) -> float:
    """The weight above which documents count as good, by labelled ones."""
    if good.all() or not good.any():
        return -np.inf
    order = np.argsort(weights)
    weights, good = weights[order], good[order]
    lost = np.cumsum(good) / good.sum()
    caught = np.cumsum(~good) / (~good).sum()
    between = np.append(weights[1:] > weights[:-1], True)
    best = int(np.argmax(np.where(between, caught - care * lost, -np.inf)))
    if caught[best] <= care * lost[best]:
        return -np.inf
    return (weights[best] + weights[min(best + 1, len(weights) - 1)]) / 2


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The k-th largest number of a column, found by counting in ever finer bins."""
    if k <= 0:
        return np.inf
    inside = values.select(F.col(column).alias("v"))
    while True:
        low, high, n = inside.agg(F.min("v"), F.max("v"), F.count("v")).first()
        if k >= n:
            return -np.inf if low is None else low
        if low == high:
            return low
        if n <= _BINS:
            return inside.orderBy(F.desc("v")).limit(k).agg(F.min("v")).first()[0]
        place = F.least(F.floor((F.col("v") - low) / (high - low) * _BINS), F.lit(_BINS - 1))
        for row in sorted(inside.groupBy(place.alias("bin")).count().collect(), key=lambda r: -r.bin):
            if k <= row["count"]:
                inside = inside.where(place == row.bin)
                break
            k -= row["count"]


def polite_texts(documents: DataFrame, known: DataFrame, care: float) -> Callable[[pa.Array], np.ndarray]:
    """A test whether texts hold no word as telling as the labelled toxic ``documents`` do."""
    def labelled(condition: str) -> DataFrame:
        chosen = known.where(condition).select("labelled").distinct()
        return documents.join(F.broadcast(chosen), documents["doc_id"] == chosen["labelled"], "left_semi")

    toxic, clean = (count_hashes(labelled(f"{label} AND place % 2 = 0"), "text", _HOLDERS, _held).astype(np.int32)
                    for label in ("NOT polite", "polite"))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(_toxicity(part.column("text"), toxic, clean))], names=["doc_id", "toxicity"])

    tested = (labelled("place % 2 != 0").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
              .mapInArrow(rate, "doc_id long, toxicity double")
              .join(F.broadcast(known), F.col("doc_id") == F.col("labelled")).select("toxicity", "polite").toPandas())
    limit = -_cut(-tested["toxicity"].to_numpy(float), tested["polite"].to_numpy(bool), care)
    return lambda texts: _toxicity(texts, toxic, clean) <= limit


def resample(documents: DataFrame, labels: DataFrame, k: int | None = None, sample: int = 40_000,
             care: float = 5.0, seed: int = 17) -> DataFrame:
    """Draw ``k`` documents by how much they read like the good ones.

    ``labels`` (``doc_id``, ``quality`` 1 or 0, ``toxic`` 1 or 0) covers some
    documents.  Of at most ``sample`` labelled documents, half the good ones
    form the target model.  Without ``k`` the other half sets it: ``k`` is then
    the number of documents above the weight that best parts good from bad,
    where losing a share of the good counts ``care`` times as much as keeping
    that share of the bad.

    Toxic documents are left out.  Which words tell them is learned from half
    the labelled documents, and how telling a word must be is set by the other
    half, with the same ``care`` for losing clean ones.

    Returns the columns of ``documents`` with ``log_weight`` and ``draw``, the
    noisy weight.  The noise depends on ``doc_id`` and ``seed`` only, so a
    repeated task draws the same rows; rows that share a doc_id or tie at the
    edge stay together.  Null or empty texts have weight 0 and are kept unless
    ``k`` excludes them.  Without labelled good or bad documents all rows stay,
    but for toxic ones if some are labelled.
    """
    known = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
             .select(F.col("doc_id").alias("labelled"),
                     (F.col("quality") == 1).alias("good"),
                     (F.coalesce("toxic", F.lit(0)) == 0).alias("polite"),
                     F.xxhash64("doc_id", F.lit(seed)).alias("place"))
             .orderBy("place", "labelled").limit(sample))
    known = stored(known, "quality-labels")
    target = known.where("good AND polite AND place % 2 = 0").select("labelled").distinct()
    texts = documents.join(F.broadcast(target), documents["doc_id"] == target["labelled"], "left_semi")
    ratio = _log_ratio(count_hashes(texts, "text", _COUNTERS, _features),
                       count_hashes(documents, "text", _COUNTERS, _features))

    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed + 1)), 11) + 0.5) / float(1 << 53)
    weighed = weigh(documents, ratio, polite_texts(documents, known, care)).withColumn(
        "draw", F.col("log_weight") - F.log(-F.log(uniform)))
    weights = stored(weighed.select("doc_id", "log_weight", "draw"), "quality-weights")
    if k is None:
        checked = (weights.join(F.broadcast(known.where("NOT (good AND polite AND place % 2 = 0)")),
                                F.col("doc_id") == F.col("labelled"))
                   .select("log_weight", (F.col("good") & F.col("polite")).alias("good")).limit(2 * sample).toPandas())
        cut = _cut(checked["log_weight"].to_numpy(float), checked["good"].to_numpy(bool), care)
        k = weights.where(F.col("log_weight") >= float(cut)).count()
    return weighed.where(F.col("draw") >= float(kth_largest(weights, "draw", k)))


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents drawn as good, with their weights."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return resample(documents, read_table(spark, data_dir, "labels")).select("doc_id", "log_weight", "draw")
