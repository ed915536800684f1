"""Publish messages onto a topic: one text record per message, keyed by ride."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ridewait.functions.timebuckets import LOG_TS_FORMAT
from ridewait.plans.replay import LOG_COLUMNS


def topic_records(messages: DataFrame) -> DataFrame:
    """``record_key`` (ride id) and ``line`` (seven comma-separated fields, nulls empty)."""
    line = F.to_csv(F.struct(*LOG_COLUMNS), {"timestampFormat": LOG_TS_FORMAT, "nullValue": ""})
    return messages.select(F.col("ride_id").cast("string").alias("record_key"), line.alias("line"))


def kafka_rows(records: DataFrame) -> DataFrame:
    """Records as Kafka's ``key`` and ``value`` columns."""
    return records.select(F.col("record_key").alias("key"), F.col("line").alias("value"))


def publish_to_kafka(records: DataFrame, brokers: str, topic: str) -> None:
    """Write every record once to a Kafka topic (no header record)."""
    (kafka_rows(records).write.format("kafka")
     .option("kafka.bootstrap.servers", brokers).option("topic", topic).save())


def publish_to_folder(records: DataFrame, path: str) -> None:
    """Land the records in a folder, the file form of a topic that file streams read."""
    records.write.mode("errorifexists").parquet(path)
