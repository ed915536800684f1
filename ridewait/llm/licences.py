"""Recognise licence texts by the digest of their canonical form."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewait.llm.tables import read_table

#: One-line notices by the SPDX identifier of the licence they name.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "SPDX-License-Identifier: Apache-2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "SPDX-License-Identifier: CC-BY-4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "SPDX-License-Identifier: CC-BY-NC-4.0"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "SPDX-License-Identifier: CC-BY-SA-4.0"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3", "SPDX-License-Identifier: GPL-3.0-only"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License", "SPDX-License-Identifier: MIT"],
}
#: Spellings that licence texts use for the same word.
SPELLINGS = {
    "licence": "license",
    "sub-license": "sublicense",
    "non-infringement": "noninfringement",
    "acknowledgement": "acknowledgment",
    "copyright owner": "copyright holder",
    "merchantibility": "merchantability",
    "&": "and",
}
# A copyright line names a year or an owner; lines of running text go on with one of the words left out here.
_COPYRIGHT_LINE = (r"(?m)^[^\p{L}\p{N}\n]*(?:(?i:copyright (?:\(c\)|©|\d)|\(c\)|©|all rights reserved)"
                   r"|(?i:copyright) (?!(?i:holder|owner|notice|licen[sc]e|law|statement|interest|act|and|or|in|on|to|of|is)s?\b)"
                   r"(?:\p{Lu}|<|\[))[^\n]*$")
_TITLE_WORDS = 10  # a longer first line is no title


def canonical_lines(text: str) -> Column:
    """A text in lower case without copyright lines and punctuation, one spelling for each word, line by line."""
    column = F.lower(F.regexp_replace(text, _COPYRIGHT_LINE, ""))
    for spelling, common in SPELLINGS.items():
        column = F.replace(column, F.lit(spelling), F.lit(common))
    return F.transform(F.split(F.regexp_replace(column, r"[^\p{L}\p{N}\n]+", " "), "\n"), lambda line: F.trim(line))


def _whole(lines: str) -> Column:
    return F.array_join(F.filter(lines, lambda line: line != ""), " ")


def _untitled(lines: str) -> Column:
    """The text after a first line such as "The MIT License (MIT)"; null without such a title."""
    filled = F.filter(lines, lambda line: line != "")
    title = F.get(filled, 0)
    titled = title.contains("license") & (F.size(F.split(title, " ")) <= _TITLE_WORDS) & (F.size(filled) > 1)
    return F.when(titled, F.array_join(F.slice(filled, 2, F.greatest(F.size(filled) - 1, F.lit(1))), " "))


def known_licences(spark: SparkSession) -> DataFrame:
    """``digest`` and ``licence`` of the licence texts and notices that come with the library."""
    texts = [(file.name.removesuffix(".txt"), file.read_text())
             for file in resources.files("ridewait.llm").joinpath("licences").iterdir() if file.name.endswith(".txt")]
    # Licences are often given without the advice on their use that follows the terms, or the title in their first line.
    end = "END OF TERMS AND CONDITIONS"
    texts += [(name, text.partition(end)[0] + last) for name, text in texts if end in text for last in ("", end)]
    texts += [(name, text.lstrip().partition("\n")[2]) for name, text in texts]
    texts += [(name, notice) for name, notices in NOTICES.items() for notice in notices]
    return (spark.createDataFrame(sorted(texts), "licence string, text string")
            .withColumn("lines", canonical_lines("text"))
            .groupBy(F.sha2(_whole("lines"), 256).alias("digest")).agg(F.min("licence").alias("licence")))


def find_licences(documents: DataFrame, known: DataFrame) -> DataFrame:
    """Per ``doc_id`` the ``licence`` that its whole text is, and ``notices``, those that single lines are.

    ``known`` has ``digest`` and ``licence`` of few enough texts to be sent to
    every task.  A title above the text may be any that names a license.  ``licence`` is null and ``notices`` empty for documents without
    known texts, null texts included.  Rows that share a doc_id give one row.
    """
    lines = documents.select("doc_id", F.coalesce(canonical_lines("text"), F.array()).alias("lines"))
    texts = F.concat(F.array(*[F.struct(F.lit(True).alias("whole"), F.sha2(text, 256).alias("digest"))
                             for text in (_whole("lines"), _untitled("lines"))]),
                     F.transform(F.filter("lines", lambda line: line != ""),
                                 lambda line: F.struct(F.lit(False).alias("whole"), F.sha2(line, 256).alias("digest"))))
    return (lines.select("doc_id", F.explode(texts).alias("text")).select("doc_id", "text.*")
            .join(F.broadcast(known), "digest", "left")
            .groupBy("doc_id")
            .agg(F.min(F.when(F.col("whole"), F.col("licence"))).alias("licence"),
                 F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("notices")))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of all documents."""
    return find_licences(read_table(spark, data_dir, "documents"), known_licences(spark))
