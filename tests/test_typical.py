from pyspark.sql import functions as F

from ridewait.operators.backfill import backfill_samples, uncounted_waits
from ridewait.plans.typical import (
    archive_pickups, bucket_pickups, serving_hashes, typical_day, typical_day_from_archive, typical_week,
)
from tests.helpers import archive_frame, rows_of

# Pickups of a worked example: a ride picked up at 00:43:30 after 189 s, one on
# another date, one wrapping past midnight, one too short, one outside the grid,
# plus odd rows: a copy, a lower-case type, a null time, a null value and a
# negative wait.
ROWS = [
    (0, 4, "2013-01-07 00:01:05", -73.98, 40.75, 200.0, "PKP"),
    (1, 1, "2013-01-07 00:40:21", -73.893, 40.885, 189.0, "REQ"),
    (2, 1, "2013-01-07 00:43:30", -73.893, 40.885, 189.0, "PKP"),
    (2, 1, "2013-01-07 00:43:30", -73.893, 40.885, 189.0, "PKP"),
    (3, 2, "2013-01-07 00:44:10", -73.893, 40.885, 125.0, "PKP"),
    (4, 5, "2013-01-07 00:44:20", -73.893, 40.885, 59.0, "PKP"),
    (5, 6, "2013-01-07 00:44:30", 0.0, 0.0, 300.0, "PKP"),
    (6, 3, "2013-01-08 00:45:00", -73.893, 40.885, 180.0, "PKP"),
    (7, 8, "2013-01-07 00:45:00", -73.893, 40.885, 600.0, "pkp"),
    (8, 9, None, -73.893, 40.885, 600.0, "PKP"),
    (9, 10, "2013-01-07 00:45:00", -73.893, 40.885, None, "PKP"),
    (10, 11, "2013-01-07 00:45:00", -73.893, 40.885, -2.0, "PKP"),
]

EXPECTED = [
    (0, 267, 1, 60.0, 60.0),
    (40, 17, 1, 180.0, 180.0),
    (41, 17, 1, 120.0, 120.0),
    (42, 17, 3, 120.0, 168.0),
    (43, 17, 2, 90.0, 114.0),
    (44, 17, 1, 60.0, 60.0),
    (1438, 267, 1, 180.0, 180.0),
    (1439, 267, 1, 120.0, 120.0),
]


def test_typical_day_golden(spark):
    got = rows_of(typical_day_from_archive(archive_frame(spark, ROWS)), ["time_bucket", "zone"])
    assert got == EXPECTED


def test_backfill_worked_example(spark):
    df = spark.createDataFrame([(43, 17, 189.0)], "time_bucket int, zone int, wait_s double")
    got = rows_of(backfill_samples(df).select("d", "time_bucket", "eta_s"), ["d"])
    assert got == [(1, 42, 60.0), (2, 41, 120.0), (3, 40, 180.0)]


def test_backfill_guards_short_and_negative_waits(spark):
    df = spark.createDataFrame([(5, 1, 59.9), (5, 1, 0.0), (5, 1, -2.0), (0, 1, 60.0)],
                               "time_bucket int, zone int, wait_s double")
    got = rows_of(backfill_samples(df).select("time_bucket", "eta_s"))
    assert got == [(1439, 60.0)]


def test_sample_count_equals_sum_of_whole_minutes(spark):
    pickups = bucket_pickups(archive_pickups(archive_frame(spark, ROWS)))
    expected = sum(int(r.wait_s // 60) for r in pickups.collect() if r.wait_s >= 60)
    assert typical_day(pickups).agg(F.sum("n")).first()[0] == expected


def test_quarter_hour_period(spark):
    rows = [(0, 1, "2013-01-07 01:00:00", -73.893, 40.885, 1900.0, "PKP")]
    got = rows_of(typical_day_from_archive(archive_frame(spark, rows), period_s=900), ["time_bucket"])
    assert got == [(2, 17, 1, 1800.0, 1800.0), (3, 17, 1, 900.0, 900.0)]


def test_serving_hash_of_bucket_42(spark):
    hashes = serving_hashes(typical_day_from_archive(archive_frame(spark, ROWS)))
    row = hashes.where(F.col("key") == "60b-42").first()
    assert row.fields == {"17": "3,120.0,168.0"}
    assert hashes.count() == len({b for b, *_ in EXPECTED})


def test_sketch_percentile_within_rank_bound(spark):
    rows = [(i, i, "2013-01-07 10:00:00", -73.893, 40.885, float(60 * (1 + i % 37)), "PKP") for i in range(400)]
    approx = typical_day_from_archive(archive_frame(spark, rows), approx=True)
    exact = typical_day_from_archive(archive_frame(spark, rows))
    samples = backfill_samples(bucket_pickups(archive_pickups(archive_frame(spark, rows))))
    values = {}
    for r in samples.collect():
        values.setdefault((r.time_bucket, r.zone), []).append(r.eta_s)
    assert approx.count() == exact.count()
    for r in approx.collect():
        xs = sorted(values[(r.time_bucket, r.zone)])
        n = len(xs)
        lo, hi = max(1, int(0.89 * n)), min(n, -(-91 * n // 100))
        assert xs[lo - 1] <= r.p90_eta <= xs[hi - 1]


def test_quarter_hour_serving_hashes_parse_back(spark):
    typical = typical_day_from_archive(archive_frame(spark, ROWS), period_s=900)
    hashes = serving_hashes(typical, period_s=900).collect()
    parsed = sorted((int(h.key.split("-")[1]), int(z), int(v.split(",")[0]), float(v.split(",")[1]),
                     float(v.split(",")[2])) for h in hashes for z, v in h.fields.items())
    assert all(h.key.startswith("900b-") for h in hashes)
    assert parsed == sorted(tuple(r) for r in typical.collect())


def test_weekday_of_samples_crossing_midnight(spark):
    # 2013-01-07 was a Monday: a pickup at 00:01:05 after 200 s stands for
    # Monday 00:00 and Sunday 23:59 and 23:58.
    rows = [(0, 4, "2013-01-07 00:01:05", -73.98, 40.75, 200.0, "PKP")]
    got = rows_of(typical_week(archive_frame(spark, rows)).select("weekday", "time_bucket", "n"),
                  ["weekday", "time_bucket"])
    assert got == [(1, 0, 1), (7, 1438, 1), (7, 1439, 1)]


def test_long_waits_give_every_sample_and_odd_ones_are_reported(spark):
    rows = [(1, 10, 3 * 86400.0 + 5), (2, 10, float("nan")), (3, 10, float("inf")), (4, 10, 59.0), (5, 10, 1e15)]
    pickups = spark.createDataFrame(rows, "id int, time_bucket int, wait_s double")
    samples = backfill_samples(pickups, period_s=60)
    assert samples.agg({"d": "max"}).first()[0] == samples.count() == 3 * 1440
    assert {(r.id, r.reason) for r in uncounted_waits(pickups).collect()} == {
        (2, "nan_wait"), (3, "infinite_wait"), (5, "wait_over_a_century")}
