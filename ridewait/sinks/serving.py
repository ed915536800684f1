"""Push serving records to a key-value store through a caller-supplied client.

The store itself is outside the library; a client is anything with
``replace_hash(key, fields)``, ``delete(key)``, ``publish(channel, message)``
and ``close()``.  Writers open one client per partition on the executors and
close it afterwards, so no data passes through the Spark driver.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame


class KeyValueClient(Protocol):
    def replace_hash(self, key: str, fields: dict[str, str]) -> None: ...

    def delete(self, key: str) -> None: ...

    def publish(self, channel: str, message: str) -> None: ...

    def close(self) -> None: ...


def write_hashes(hashes: DataFrame, client_factory: Callable[[], KeyValueClient]) -> None:
    """Replace each ``key``'s hash whole with ``fields``, so dropped zones disappear."""
    def send(rows) -> None:
        client = client_factory()
        try:
            for row in rows:
                client.replace_hash(row.key, dict(row.fields))
        finally:
            client.close()
    hashes.select("key", "fields").foreachPartition(send)


def delete_stale(previous: DataFrame, current: DataFrame, client_factory: Callable[[], KeyValueClient]) -> None:
    """Delete keys written before that the new result no longer has."""
    stale = previous.select("key").join(current.select("key"), on="key", how="left_anti")

    def drop(rows) -> None:
        client = client_factory()
        try:
            for row in rows:
                client.delete(row.key)
        finally:
            client.close()
    stale.foreachPartition(drop)


def publish_clock(clock: DataFrame, client_factory: Callable[[], KeyValueClient], channel: str = "time") -> None:
    """Publish the clock bucket on ``channel`` (one row per published clock)."""
    def send(rows) -> None:
        client = client_factory()
        try:
            for row in rows:
                client.publish(channel, str(row.time_bucket))
        finally:
            client.close()
    clock.select("time_bucket").foreachPartition(send)
