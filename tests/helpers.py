"""Small builders for test inputs."""

from __future__ import annotations

from datetime import datetime

from ridewait.sources.tables import ARCHIVE_SCHEMA


def ts(text: str) -> datetime:
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def archive_frame(spark, rows):
    """Archive rows ``(seq, ride_id, 'yyyy-MM-dd HH:mm:ss', lng, lat, value, type)``."""
    typed = [(s, r, ts(t) if t else None, x, y, v, m) for s, r, t, x, y, v, m in rows]
    return spark.createDataFrame(typed, ARCHIVE_SCHEMA)


def rows_of(df, order=None):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]
