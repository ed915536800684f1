"""Per-micro-batch outputs that a retried batch overwrites instead of duplicating.

Each streaming sink writes batch ``n`` of an output ``kind`` to its own
folder ``<root>/<kind>/batch=<n>``.  A retry of batch ``n`` (after a failure
or a restart from the checkpoint) recomputes the same rows from the same
inputs and replaces that folder only; folders of other batches are never
touched.  Readers take the newest batch or all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridewait.sinks.snapshots import fs_path


def batch_path(root: str, kind: str, batch_id: int) -> str:
    """Folder of batch ``batch_id`` of an output ``kind``."""
    return f"{root.rstrip('/')}/{kind}/batch={batch_id:012d}"


def write_batch(df: DataFrame, root: str, kind: str, batch_id: int) -> str:
    """Write (or, on a retry, rewrite) this batch's folder of ``kind``."""
    path = batch_path(root, kind, batch_id)
    df.write.mode("overwrite").parquet(path)
    return path


def _finished(spark: SparkSession, path: str) -> bool:
    marker, fs = fs_path(spark, f"{path}/_SUCCESS")
    return bool(fs.exists(marker))


def _listed_ids(spark: SparkSession, root: str, kind: str) -> list[int]:
    """Ids of all batch folders of ``kind`` (finished or not), ascending; one listing."""
    jpath, fs = fs_path(spark, f"{root.rstrip('/')}/{kind}")
    if not fs.exists(jpath):
        return []
    return sorted(int(st.getPath().getName().split("=", 1)[1]) for st in fs.listStatus(jpath)
                  if st.isDirectory() and st.getPath().getName().startswith("batch="))


def batch_ids(spark: SparkSession, root: str, kind: str) -> list[int]:
    """Ids of the finished batches of ``kind``, ascending."""
    return [b for b in _listed_ids(spark, root, kind) if _finished(spark, batch_path(root, kind, b))]


def previous_batch(spark: SparkSession, root: str, kind: str, batch_id: int) -> str | None:
    """Folder of the newest finished batch before ``batch_id``, or None.

    Micro-batch ids are consecutive, so the batch before is checked first;
    the folder is listed only when it is missing (the first batch, or after
    a gap), which keeps the cost per batch constant on a long stream.
    """
    if batch_id > 0 and _finished(spark, batch_path(root, kind, batch_id - 1)):
        return batch_path(root, kind, batch_id - 1)
    for b in reversed([b for b in _listed_ids(spark, root, kind) if b < batch_id]):
        if _finished(spark, batch_path(root, kind, b)):
            return batch_path(root, kind, b)
    return None


def latest_batch(spark: SparkSession, root: str, kind: str) -> str | None:
    """Folder of the newest finished batch of ``kind``, or None."""
    for b in reversed(_listed_ids(spark, root, kind)):
        if _finished(spark, batch_path(root, kind, b)):
            return batch_path(root, kind, b)
    return None
