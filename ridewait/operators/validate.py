"""Validate archived messages and remove landed copies.

A valid archive row has ``msg_type`` exactly REQ, ETA or PKP (case, white space
and Unicode form matter), a time and a value.  Rows landed twice are identical
in every column, so one row per ``seq`` is the same as one per distinct row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ridewait.config import MESSAGE_TYPES, SERVICE_GRID, GridSpec
from ridewait.functions.grid import grid_zone
from ridewait.functions.timebuckets import minute_of_day
from ridewait.sources.tables import ARCHIVE_SCHEMA

ARCHIVE_COLUMNS = tuple(f.name for f in ARCHIVE_SCHEMA.fields)

# Stored size of the rows that one task sorts to find copies.  In memory they take
# 10 to 20 times as much, as messages compress well.
SHARE_BYTES = 16 << 20
# Spark gives a huge size to inputs whose size it doesn't know.
MOST_SHARES = 100_000

# Reasons an archive row is invalid, in the order they are checked.
ARCHIVE_REJECT_REASONS = ("bad_type", "null_time", "null_value")


def _defaults(msg_type: Column | None, ts: Column | None, value_s: Column | None) -> tuple:
    return (msg_type if msg_type is not None else F.col("msg_type"),
            ts if ts is not None else F.col("ts"),
            value_s if value_s is not None else F.col("value_s"))


def archive_reason(msg_type: Column | None = None, ts: Column | None = None,
                   value_s: Column | None = None) -> Column:
    """First failed check of an archive row, null when the row is valid."""
    msg_type, ts, value_s = _defaults(msg_type, ts, value_s)
    return (F.when(msg_type.isNull() | ~msg_type.isin(*MESSAGE_TYPES), F.lit("bad_type"))
            .when(ts.isNull(), F.lit("null_time"))
            .when(value_s.isNull(), F.lit("null_value")))


def is_valid(msg_type: Column | None = None, ts: Column | None = None,
             value_s: Column | None = None) -> Column:
    """True for valid rows; written as plain predicates so they reach the scan."""
    msg_type, ts, value_s = _defaults(msg_type, ts, value_s)
    return msg_type.isin(*MESSAGE_TYPES) & ts.isNotNull() & value_s.isNotNull()


def deal_by_seq(rows: DataFrame, share_bytes: int = SHARE_BYTES) -> DataFrame:
    """``rows`` shuffled by ``seq`` into shares that don't grow with the tables read.

    The session's number of shuffle partitions is enough for small tables, and is
    kept where the size of an input isn't known.
    """
    inputs = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    size = sum(int(str(inputs.apply(i).stats().sizeInBytes())) for i in range(inputs.size()))
    shares = size // share_bytes + 1
    if int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) < shares <= MOST_SHARES:
        return rows.repartition(shares, "seq")
    return rows.repartition("seq")


def once_each(rows: DataFrame, share_bytes: int = SHARE_BYTES) -> DataFrame:
    """Every distinct row once; ``rows`` have a ``seq``.

    Few rows are copies, so an aggregation before the shuffle would save nothing
    and keep all rows of a file in the memory of one task.  Dealt by ``seq`` and
    sorted, copies are neighbours, and a share that doesn't fit in memory spills.
    """
    copies = Window.partitionBy("seq", *[name for name in rows.columns if name != "seq"]).orderBy("seq")
    return (deal_by_seq(rows, share_bytes).withColumn("_copy", F.row_number().over(copies))
            .where(F.col("_copy") == 1).drop("_copy"))


def valid_messages(archive: DataFrame, msg_types: tuple[str, ...] = MESSAGE_TYPES,
                   columns: tuple[str, ...] = ARCHIVE_COLUMNS) -> DataFrame:
    """Valid rows of the given types, one per ``seq``.

    The type filter is applied before the de-duplication so that, for
    example, only pickups are shuffled when only pickups are needed.
    """
    rows = archive.where(F.col("msg_type").isin(*msg_types) & F.col("ts").isNotNull()
                         & F.col("value_s").isNotNull())
    return once_each(rows.select(*columns))


def clean_messages(archive: DataFrame, grid: GridSpec = SERVICE_GRID) -> DataFrame:
    """Valid messages once each, with grid zone and minute of day attached."""
    return (valid_messages(archive)
            .withColumn("zone", grid_zone("longitude", "latitude", grid))
            .withColumn("time_bucket", minute_of_day("ts")))


def rejected_messages(archive: DataFrame) -> DataFrame:
    """Invalid rows once per ``seq`` with the first reason they failed."""
    return (archive.where(~F.coalesce(is_valid(), F.lit(False)))
            .select("seq", "ride_id", "msg_type", archive_reason().alias("reason"))
            .distinct())


def repeated_rows(archive: DataFrame) -> DataFrame:
    """Every ``seq`` landed more than once, with its number of copies."""
    # Copies agree in every column, so grouping by them too keeps the
    # aggregate hash-based without changing the groups.
    return (archive.groupBy("seq", "ride_id", "msg_type")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))
