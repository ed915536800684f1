"""Sources: every reader states its schema, so nothing is inferred at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

# The seven-field service message as landed in the archive.
ARCHIVE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ride_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("value_s", T.DoubleType()),
    T.StructField("msg_type", T.StringType()),
])

# One record of the message topic: its position and the raw text line.
FEED_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("record_offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

# Trip columns the log builder reads, by name, with the type each is cast to.
TRIP_COLUMNS = {
    "medallion": "string",
    "hack_license": "string",
    "pickup_datetime": "timestamp",
    "pickup_longitude": "double",
    "pickup_latitude": "double",
}

# Headerless event files written by the log builder: id, time, point and wait.
EVENT_SCHEMA = T.StructType([
    T.StructField("ride_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("wait_time", T.IntegerType()),
])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The landed message archive (Parquet, possibly hour-partitioned)."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)


def read_archive_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed message archive read as a file stream."""
    reader = spark.readStream.schema(ARCHIVE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_archive_json(spark: SparkSession, root: str) -> DataFrame:
    """Hourly JSON files of messages; partition folders become columns."""
    return spark.read.schema(ARCHIVE_SCHEMA).json(root)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Records of the message topic as landed to files (batch)."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Records of the message topic landed to files, read as a stream."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def topic_records(kafka_rows: DataFrame) -> DataFrame:
    """Kafka records (``partition, offset, timestamp, value``) as feed records."""
    return kafka_rows.select(F.col("partition").cast("int").alias("topic_partition"),
                             F.col("offset").alias("record_offset"),
                             F.col("timestamp").alias("arrival_ts"),
                             F.col("value").cast("string").alias("line"))


def read_topic_stream(spark: SparkSession, brokers: str, topics: str,
                      starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to Kafka topics; keep the text value with partition and offset.

    The result has the same columns as :data:`FEED_SCHEMA`, so every job that
    takes landed feed records also takes the live topic.
    """
    return topic_records(spark.readStream.format("kafka")
                         .option("kafka.bootstrap.servers", brokers)
                         .option("subscribe", topics)
                         .option("startingOffsets", starting_offsets)
                         .load())


def _trip_projection(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(name).cast(kind).alias(name) for name, kind in TRIP_COLUMNS.items()])


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Taxi trips from Parquet; only the columns the log builder uses, by name."""
    return _trip_projection(spark.read.parquet(path))


def read_trips_csv(spark: SparkSession, path: str) -> DataFrame:
    """Taxi trips from CSV with a header; columns found by name, then cast."""
    return _trip_projection(spark.read.option("header", True).csv(path))


def read_events_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless five-column event CSV under fixed names."""
    return (spark.read.schema(EVENT_SCHEMA)
            .option("timestampFormat", "yyyy-MM-dd HH:mm:ss").csv(path))


def read_text_log(spark: SparkSession, path: str) -> DataFrame:
    """A message log as text lines, one ``line`` column per line."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def one_file_glob(path: str) -> str:
    """A glob that matches exactly the file ``path``.

    The streaming file source lists a folder or a glob; a single landed file
    is streamed through a glob whose last character is a one-letter class.
    """
    stripped = path.rstrip("/")
    return f"{stripped[:-1]}[{stripped[-1]}]"
