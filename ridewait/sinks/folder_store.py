"""A key-value store in a shared folder, for runs without a store server."""

from __future__ import annotations

import json
import time
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F


class FolderStore:
    """A client that adds one file of changes to the folder when it is closed.

    Nothing is overwritten: the newest change of a key counts, and a deleted
    key's newest change has no fields.
    """

    def __init__(self, path: str):
        self._path, self._at = path, 0
        self._changes: dict[str, list[dict]] = {"hashes": [], "messages": []}

    def _add(self, kind: str, **change) -> None:
        self._at = max(self._at + 1, time.time_ns())
        self._changes[kind].append({"at": self._at, **change})

    def replace_hash(self, key: str, fields: dict[str, str]) -> None:
        self._add("hashes", key=key, fields=fields)

    def delete(self, key: str) -> None:
        self._add("hashes", key=key, fields=None)

    def publish(self, channel: str, message: str) -> None:
        self._add("messages", channel=channel, message=message)

    def close(self) -> None:
        store, root = fs.FileSystem.from_uri(self._path)
        for kind, changes in self._changes.items():
            if changes:
                store.create_dir(f"{root}/{kind}", recursive=True)
                with store.open_output_stream(f"{root}/{kind}/{uuid.uuid4().hex}.json") as file:
                    file.write("".join(json.dumps(change) + "\n" for change in changes).encode())


def stored_hashes(spark: SparkSession, path: str) -> DataFrame:
    """Every ``key`` of the store with its ``fields``."""
    changes = spark.read.schema("at bigint, key string, fields map<string,string>").json(f"{path}/hashes")
    return changes.groupBy("key").agg(F.max_by("fields", "at").alias("fields")).where("fields IS NOT NULL")


def stored_messages(spark: SparkSession, path: str) -> DataFrame:
    """Every message published, with its ``channel`` and time ``at``."""
    return spark.read.schema("at bigint, channel string, message string").json(f"{path}/messages")


def stored_statistics(spark: SparkSession, path: str) -> DataFrame:
    """The store's hashes as rows: key, zone and the three parts of its value."""
    parts = F.split("value", ",")
    return (stored_hashes(spark, path).select(F.col("key").alias("store_key"), F.explode("fields").alias("zone", "value"))
            .select("store_key", F.col("zone").cast("int").alias("zone"), parts[0].cast("bigint").alias("n"),
                    parts[1].cast("double").alias("avg_eta"), parts[2].cast("double").alias("p90_eta")))
