"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def create_session(app_name: str = "ridewait", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs are written for.

    UTC session time (message times are wall-clock UTC), adaptive query
    execution with partition coalescing and skew-join splitting, and the UI off.
    Pass ``master`` only for local runs; on a cluster the launcher sets it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Message times are UTC wall clock; render and bucket them in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, streaming checkpoints and snapshots below
    it, so they survive the loss of any executor.  It must be set by whoever
    runs the session; there is no machine-local fallback.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/ridewait/{job}/{uuid.uuid4().hex}"


def table_root(spark: SparkSession, name: str) -> str:
    """The stable folder of a stored table below the shared folder.

    Runs add snapshots to it (see :mod:`ridewait.sinks.snapshots`); the newest
    finished snapshot is the current table.
    """
    return f"{shared_dir(spark)}/ridewait/tables/{name}"
