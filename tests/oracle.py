"""Compare a Spark result with a SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("ride_log", "feed_records", "taxi_trips", "bookings")


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v):
    """A comparable form: doubles to 6 places, times as naive UTC, maps sorted."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        v = float(v)
        return "NaN" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((str(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def sorted_rows(rows) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in rows), key=_key)


def assert_rows(actual_cols, actual, expected_cols, expected) -> int:
    assert list(actual_cols) == list(expected_cols), (list(actual_cols), list(expected_cols))
    a, e = sorted_rows(actual), sorted_rows(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    bad = [(x, y) for x, y in zip(a, e) if x != y]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
    return len(a)


def assert_same(df, sql: str, folder: str) -> int:
    """Assert equal columns and equal multisets of rows; return the row count."""
    names, expected = run_sql(sql, folder)
    return assert_rows(df.columns, [tuple(r) for r in df.collect()], names, expected)
