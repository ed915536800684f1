"""Gap-free, zero-based row numbers in a global order, without one task.

An unpartitioned window would pull every row into one task.  Instead the
order is cut into blocks by a prefix of the sort key (such as the second of
a message time): rows are numbered inside each block with a window
partitioned by the block, and each block's offset is the running count of
the blocks before it, computed over the small table of block counts (one
row per block, bounded by the time span, not by the data).  The block join
reuses the window's hash partitioning, so the data is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def number_rows(df: DataFrame, name: str, block: list[str], rest: list[Column]) -> DataFrame:
    """Add ``name`` = position (from 0) in the order ``block + rest``.

    ``block`` are non-null leading sort columns (ascending); ``rest`` the
    remaining sort expressions.  Ties in the full order are numbered
    arbitrarily but without gaps.
    """
    within = Window.partitionBy(*block).orderBy(*rest)
    numbered = df.withColumn("_pos", F.row_number().over(within) - 1)
    # Block sizes come from the numbered rows themselves, so both branches
    # share one exchange and the input is read once.
    counts = numbered.groupBy(*block).agg((F.max("_pos") + 1).alias("_rows"))
    before = Window.orderBy(*block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*block, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (numbered.join(offsets, on=block, how="inner")
            .withColumn(name, (F.col("_offset") + F.col("_pos")).cast("bigint"))
            .drop("_offset", "_pos"))


def number_in_order(df: DataFrame, name: str, block: Column, order: list[Column]) -> DataFrame:
    """Add ``name`` = position (from 0) in ``order``; the rows also come out in that order.

    Rows are shuffled once, by ranges of ``block``, so a writer needs no further sort.
    ``block`` is a coarse, non-null form of the first sort column, such as its
    minute: every task gets the sizes of all blocks.
    """
    rows = df.withColumn("_block", block)
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("_block").agg(F.count(F.lit(1)).alias("_rows")) \
        .select("_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_block").orderBy(*order)
    return (rows.repartitionByRange("_block").withColumn("_pos", F.row_number().over(within) - 1)
            .join(F.broadcast(offsets), on="_block", how="inner")
            .withColumn(name, (F.col("_offset") + F.col("_pos")).cast("bigint"))
            .drop("_block", "_offset", "_pos"))
