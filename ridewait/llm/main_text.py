"""Extract the main text of web pages as their maximum-scoring region.

A page is a sequence of words and tags.  Words score positive and tags
negative, both weighted by the container they stand in, and one linear scan
finds the run with the largest sum.  Weights come from pages that label their
own content with ``article`` or ``main``: how often a container's words are
content, and how many words a tag must bring to be worth it.
"""

from __future__ import annotations

import html
import math
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewait.llm.tables import read_table
from ridewait.llm.words import slices

#: Elements whose words are never content.  An svg may be empty and end with its own tag.
_SILENT = "script|style|title|noscript|template|select|textarea|button|svg|iframe|object"
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<svg\b(?:[^<>"']|"[^"]*"|'[^']*')*/>"""
                     rf"""|<({_SILENT})\b[^>]*>.*?(?:</\1\s*>|\Z)"""
                     r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements that hold parts of a page; each of their words is judged by the nearest that is known.
_CONTAINERS = frozenset("div section article main nav aside header footer form ul ol table dialog".split())
#: Elements inside a line of text; all others end a block.
_INLINE = frozenset("a abbr b bdi bdo big br cite code data dfn em font i img ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
_CONTENT = frozenset("article main articlebody".split())
#: Names of page parts around the content, for containers that labelled pages don't show.
_AROUND = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies dialog "
                    "footer form header menu nav navbar navigation newsletter notice pagination popup promo promoted "
                    "related share sharing sidebar aside social sponsor sponsored subscribe toolbar widget".split())
_LOWEST = -3.0


class Piece(NamedTuple):
    """A tag (without text) or a run of text, with the container it stands in."""

    text: str | None
    breaks: bool  # ends a block
    container: int
    names: tuple[str, ...]  # of all containers around it, outermost first


def pieces(page: str) -> Iterator[Piece]:
    """Tags and runs of text of a page in order."""
    open_elements: list[tuple[str, int, tuple[str, ...]]] = []
    is_open: dict[str, int] = defaultdict(int)
    here, names, number, at = 0, (), 0, 0
    for tag in _MARKUP.finditer(page):
        if tag.start() > at:
            yield Piece(page[at:tag.start()], False, here, names)
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name in _CONTAINERS and not tag[2]:
            own = {name} if name not in ("div", "section", "ul", "ol", "table") else set()
            for values in _NAMES.findall(tag[4]):
                own.update(re.findall(r"[a-z]+", " ".join(values).lower()))
            open_elements.append((name, here, names))
            is_open[name] += 1
            if own:
                number += 1
                here, names = number, (*names, " ".join(sorted(own)))
            if len(names) > 50:
                names = names[:1] + names[-40:]
        elif name in _CONTAINERS and is_open[name]:
            while True:
                ended, here, names = open_elements.pop()
                is_open[ended] -= 1
                if ended == name:
                    break
        yield Piece(" " if name == "br" else None, name not in _INLINE, here, names)
    if at < len(page):
        yield Piece(page[at:], False, here, names)


class Weights(NamedTuple):
    """Score of a word by container name, and what a tag costs outside known content."""

    words: dict[str, float]
    tag: float

    def of(self, names: tuple[str, ...]) -> float | None:
        """The lowest weight of the containers around a piece, None if none is known."""
        known = []
        for name in names:
            parts = set(name.split())
            if name in self.words:
                known.append(self.words[name])
            elif parts & _CONTENT:
                known.append(1.0)
            elif parts & _AROUND:
                known.append(_LOWEST)
        return min(known, default=None)


def learn_weights(pages: list[str]) -> Weights:
    """Weights from pages that label their content; pages that don't are passed over."""
    inside: dict[str, int] = defaultdict(int)
    outside: dict[str, int] = defaultdict(int)
    words, tags = [1, 1], [1, 1]
    for page in pages:
        found = list(pieces(page))
        if not any(set(name.split()) & _CONTENT for piece in found for name in piece.names):
            continue
        for piece in found:
            label = [bool(set(name.split()) & _CONTENT) for name in piece.names]
            around = any(set(name.split()) & _AROUND for name in piece.names)
            content = any(label) and not around
            if piece.text is None:
                tags[content] += 1
                continue
            count = len(piece.text.split())
            words[content] += count
            for name in set(piece.names):
                (inside if content else outside)[name] += count
    weights = {name: max(_LOWEST, min(1.0, math.log((inside[name] + 1) / (outside[name] + 1))))
               for name in {*inside, *outside} if inside[name] + outside[name] >= 50}
    return Weights(weights, math.sqrt(words[0] / tags[0] * words[1] / tags[1]))


def best_region(scores: list[float]) -> tuple[int, int]:
    """Start and end of the run with the largest sum, the first and shortest of equals; empty if none is positive."""
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, region = total, (start, i + 1)
    return region


def _whole_container(found: list[Piece], start: int, end: int) -> tuple[int, int]:
    """The region widened to the innermost content container that holds all of its text, if there is one."""
    paths = {piece.names for piece in found[start:end] if piece.text and piece.text.strip()}
    common = os.path.commonprefix(list(paths)) if paths else ()
    depth = max((i + 1 for i, name in enumerate(common) if set(name.split()) & _CONTENT), default=0)
    if depth:
        while start and found[start - 1].names[:depth] == common[:depth]:
            start -= 1
        while end < len(found) and found[end].names[:depth] == common[:depth]:
            end += 1
    return start, end


def main_text(page: str, weights: Weights) -> str:
    """The blocks of the page's content, joined by empty lines."""
    found = list(pieces(page))
    judged: dict[tuple[str, ...], float | None] = {}
    scores = []
    for piece in found:
        if piece.names not in judged:
            judged[piece.names] = weights.of(piece.names)
        weight = judged[piece.names]
        if piece.text is None:
            scores.append(0.0 if weight is not None and weight > 0 else -weights.tag)
        else:
            scores.append((1.0 if weight is None else weight) * len(piece.text.split()))
    start, end = best_region(scores)
    held = {piece.container for piece in found[start:end] if piece.container and piece.text and piece.text.strip()}
    inside = [i for i, piece in enumerate(found) if piece.container in held]
    start, end = min([start, *inside[:1]]), max([end, *(i + 1 for i in inside[-1:])])
    start, end = _whole_container(found, start, end)
    blocks, block = [], []
    for piece in found[start:end]:
        if piece.breaks:
            blocks.append("".join(block))
            block = []
        elif piece.text and (judged[piece.names] or 0) >= 0:
            block.append(piece.text)
    blocks.append("".join(block))
    texts = (" ".join(html.unescape(text).split()) for text in blocks)
    return "\n\n".join(text for text in texts if text)


def extract_main_text(pages: DataFrame, sample: int = 1000, longest: int = 100_000) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    Weights are learned from the ``sample`` pages with the smallest page_id
    among those of at most ``longest`` characters that label their content.
    The text of a null or empty page, or one without content, is empty.
    """
    labelled = (pages.where(F.length("html").between(1, longest) & F.col("html").rlike("(?i)<(article|main)\\b"))
                .select("page_id", "html").orderBy("page_id", "html").limit(sample).select("html").collect())
    weights = learn_weights([row.html for row in labelled])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = [main_text(page or "", weights) for page in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                     pa.array([len(text) for text in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.col("html").cast("string").alias("html"))
            .mapInArrow(extract, "page_id long, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
