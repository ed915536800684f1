"""Text file sets with one header line."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def write_single_header_text(lines: DataFrame, header: str, path: str, order: str = "seq") -> None:
    """Write ``line`` texts in ``order`` with ``header`` once, before the first line.

    The header joins the data as the smallest key, and a range-partitioned
    global sort puts it at the top of the first part file only.
    """
    head = lines.sparkSession.createDataFrame([(header,)], "line string") \
        .select(F.lit(None).cast("bigint").alias(order), "line")
    (lines.select(order, "line").unionByName(head)
     .orderBy(F.col(order).asc_nulls_first())
     .select("line").write.text(path))


def write_ordered_text(lines: DataFrame, header: str, path: str) -> None:
    """Write ``line`` texts that already come in order, compressed, after a first file with the ``header``."""
    head = lines.sparkSession.createDataFrame([(header,)], "line string").coalesce(1)
    head.unionByName(lines.select("line")).write.text(path, compression="gzip")
