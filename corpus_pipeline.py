"""Prepare a text corpus for training: select, clean, de-duplicate, decontaminate and tokenise.

Each stage is a function of (spark, docs, sf_dir): ``docs`` holds the documents
that the stage before kept, ``sf_dir`` the folder of the corpus tables.  All
stages but the last return documents with their columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewait.llm.bpe import encode_documents
from ridewait.llm.leaks import find_leaks
from ridewait.llm.lines import drop_repeated_lines
from ridewait.llm.near import near_duplicate_groups
from ridewait.llm.quality import resample
from ridewait.llm.tables import read_table, stored


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that read like those labelled as good."""
    return resample(docs, read_table(spark, sf_dir, "labels")).select(docs.columns)


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that earlier documents have, and documents of which nothing else is left."""
    cleaned = drop_repeated_lines(docs)
    return cleaned.where((F.col("dropped_lines") == 0) | F.col("text").rlike(r"\S")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    groups = near_duplicate_groups(docs)
    copies = stored(groups.where("component_id < doc_id").select("doc_id").distinct(), "near-copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = stored(find_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_documents(docs.select("doc_id", "text"), path).select("doc_id", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("quality", select_quality),
    ("lines", clean_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", remove_benchmark_leaks),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
