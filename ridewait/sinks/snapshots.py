"""Replace a table by writing a new snapshot next to the old ones.

A job never deletes a folder it was given.  Each write lands in a fresh
``<root>/snapshot=<version>`` folder; readers take the newest complete one,
so a replacement is atomic for readers and a failed write is never read.
Older snapshots stay until the owner of the root prunes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def fs_path(spark: SparkSession, root: str):
    """The Hadoop path and file system of ``root`` (any scheme the cluster knows)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_version() -> str:
    """A snapshot version that sorts by creation time."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, root: str, fmt: str = "parquet") -> str:
    """Write ``df`` as the newest snapshot under ``root``; return its path."""
    path = f"{root.rstrip('/')}/snapshot={new_version()}"
    df.write.format(fmt).mode("errorifexists").save(path)
    return path


def _snapshots(spark: SparkSession, root: str) -> list[str]:
    """Paths of all snapshots under ``root``, finished or not, oldest first."""
    jpath, fs = fs_path(spark, root)
    if not fs.exists(jpath):
        return []
    names = sorted(st.getPath().getName() for st in fs.listStatus(jpath)
                   if st.isDirectory() and st.getPath().getName().startswith("snapshot="))
    return [f"{root.rstrip('/')}/{name}" for name in names]


def _finished(spark: SparkSession, path: str) -> bool:
    success, fs = fs_path(spark, f"{path}/_SUCCESS")
    return fs.exists(success)


def finished_snapshots(spark: SparkSession, root: str) -> list[str]:
    """Paths of all snapshots that finished writing, oldest first."""
    return [path for path in _snapshots(spark, root) if _finished(spark, path)]


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """Path of the newest snapshot that finished writing, or None."""
    return next((path for path in reversed(_snapshots(spark, root)) if _finished(spark, path)), None)


def read_latest(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The newest finished snapshot under ``root``."""
    path = latest_snapshot(spark, root)
    if path is None:
        raise FileNotFoundError(f"no snapshot under {root}")
    return spark.read.format(fmt).load(path)
