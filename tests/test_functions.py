import hashlib
import math

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from ridewait.config import SERVICE_GRID, check_period
from ridewait.functions import grid_zone, time_bucket, second_of_day, exponential_wait, hash_uniform
from ridewait.functions.encode import encode_stats, serving_key, type_rank
from tests.helpers import ts

# Points at the box edges and inside it, with the zone each must get.
GRID_CASES = [
    (-74.05, 40.89, 0),
    (-73.8701, 40.6801, 399),
    (-73.893, 40.885, 17),
    (-73.95, 40.78, 211),
    (-73.98, 40.75, 267),
    (-73.87, 40.75, None),
    (-73.98, 40.68, None),
    (0.0, 0.0, None),
    (float("nan"), 40.75, None),
    (-73.98, float("nan"), None),
    (None, 40.75, None),
    (-73.98, None, None),
    (float("-inf"), 40.75, None),
]


def test_grid_zone_edges(spark):
    df = spark.createDataFrame([(x, y) for x, y, _ in GRID_CASES], "lng double, lat double")
    got = [r.z for r in df.select(grid_zone("lng", "lat").alias("z")).collect()]
    assert got == [z for _, _, z in GRID_CASES]


def test_grid_zone_fine_grid(spark):
    df = spark.createDataFrame([(-74.05, 40.89), (-73.8701, 40.6801)], "lng double, lat double")
    got = [r.z for r in df.select(grid_zone("lng", "lat", SERVICE_GRID.with_size(40)).alias("z")).collect()]
    assert got == [0, 1599]


@pytest.mark.parametrize("text,minute,second", [
    ("2013-01-07 00:00:59", 0, 59),
    ("2013-01-07 00:43:30", 43, 2610),
    ("2013-01-07 23:59:59", 1439, 86399),
    ("1970-01-01 00:04:03", 4, 243),
])
def test_time_buckets(spark, text, minute, second):
    df = spark.createDataFrame([(ts(text),)], "t timestamp")
    row = df.select(time_bucket("t", 60).alias("m"), second_of_day("t").alias("s"),
                    time_bucket("t", 900).alias("q")).first()
    assert (row.m, row.s, row.q) == (minute, second, second // 900)


def test_time_bucket_ignores_session_zone(spark):
    instant = F.to_timestamp(F.lit("2013-01-07T00:43:30Z"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(time_bucket(instant).alias("m"), second_of_day(instant).alias("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row.m, row.s) == (43, 2610)


def test_period_must_divide_day():
    assert check_period(60) == 60
    with pytest.raises(ValueError):
        check_period(7)


def _expected_wait(medallion: str, pickup: str) -> int:
    digits = hashlib.md5(f"{medallion},{pickup}".encode()).hexdigest()[:8]
    u = int(digits, 16) / 2 ** 32
    return math.floor(-300 * math.log(1 - u))


def test_exponential_wait_matches_md5_rule(spark):
    rows = [("A" * 32, "2025-02-24 08:00:00"), ("0F" * 16, "2025-02-24 23:59:59"),
            ("1A86ACA131FBFADDFD5000000000000B", "2025-02-24 00:00:01")]
    df = spark.createDataFrame([(m, ts(p)) for m, p in rows], "m string, p timestamp")
    got = [r.w for r in df.select(exponential_wait(F.col("m"), F.col("p")).alias("w")).collect()]
    assert got == [_expected_wait(m, p) for m, p in rows]


def test_hash_uniform_range(spark):
    df = spark.range(2000).select(hash_uniform(F.col("id").cast("string")).alias("u"))
    row = df.agg(F.min("u"), F.max("u"), F.avg("u")).first()
    assert 0 <= row[0] and row[1] < 1 and abs(row[2] - 0.5) < 0.05


def test_encodings(spark):
    df = spark.createDataFrame([(3, 120.0, 168.0, 42, "PKP")], "n long, a double, p double, b int, t string")
    row = df.select(encode_stats(F.col("n"), F.col("a"), F.col("p")).alias("v"),
                    serving_key(60, F.col("b")).alias("k"), type_rank(F.col("t")).alias("r")).first()
    assert (row.v, row.k, row.r) == ("3,120.0,168.0", "60b-42", 2)


def python_zone(lng, lat, n=20):
    if lng is None or lat is None:
        return None
    sx = (lng - (-74.05)) / ((-73.87) - (-74.05))
    sy = (40.89 - lat) / (40.89 - 40.68)
    if not (0 <= sx < 1 and 0 <= sy < 1):
        return None
    return math.floor(sy * n) * n + math.floor(sx * n)


coordinate = st.one_of(st.none(), st.sampled_from([-74.05, -73.87, 40.68, 40.89, float("nan"), float("inf")]),
                       st.floats(-74.2, -73.7), st.floats(40.5, 41.0))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(coordinate, coordinate), min_size=1, max_size=50))
def test_grid_zone_matches_plain_arithmetic(spark, points):
    df = spark.createDataFrame(points, "lng double, lat double")
    got = [r.z for r in df.select(grid_zone("lng", "lat").alias("z")).collect()]
    assert got == [python_zone(x, y) for x, y in points]
