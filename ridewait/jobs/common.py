"""Shared table access for the entry points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridewait.session import use_utc
from ridewait.sources.tables import read_archive, read_feed, read_trips


def table_path(data_dir: str, name: str) -> str:
    """Path of a table's Parquet file in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message archive (``ride_log``) of a data folder, in a UTC session."""
    use_utc(spark)
    return read_archive(spark, table_path(data_dir, "ride_log"))


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic records (``feed_records``) of a data folder, in a UTC session."""
    use_utc(spark)
    return read_feed(spark, table_path(data_dir, "feed_records"))


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip columns of ``taxi_trips`` in a data folder, in a UTC session."""
    use_utc(spark)
    return read_trips(spark, table_path(data_dir, "taxi_trips"))
