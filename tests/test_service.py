"""Jobs that judge the service, against results worked out by hand or by a plain loop."""

import os
from collections import defaultdict
from datetime import date

from ridewait.jobs import files, live, service as jobs
from ridewait.jobs.archive import typical_day_table
from ridewait.operators.validate import clean_messages
from ridewait.plans import service
from tests.helpers import archive_frame, rows_of, ts
from tests.oracle import sorted_rows

X, Y = -73.95, 40.78


def test_episodes_end_at_gaps_and_equal_waits(spark):
    minutes = [("2025-03-03 23:58:00", 90.0), ("2025-03-03 23:59:00", 70.0), ("2025-03-04 00:00:00", 80.0),
               ("2025-03-04 00:01:00", 60.0), ("2025-03-04 00:02:00", 61.0), ("2025-03-04 00:03:00", float("nan"))]
    by_minute = spark.createDataFrame([(ts(t), 7, 1, v, v) for t, v in minutes],
                                      "minute_start timestamp, zone int, n bigint, avg_eta double, p90_eta double")
    typical = spark.createDataFrame([(b, 7, 1, 60.0, 60.0) for b in (1438, 1439, 0, 1, 2, 3)],
                                    "time_bucket int, zone int, n bigint, avg_eta double, p90_eta double")
    found = service.underserved_episodes(by_minute, typical)
    assert [(r.start_minute.minute, r.end_minute.minute, r.n_minutes, r.avg_excess_s, r.max_excess_s)
            for r in found.orderBy("start_minute").collect()] == [(58, 0, 3, 20.0, 30.0), (2, 2, 1, 1.0, 1.0)]


def test_backtest_counts_a_wait_on_both_sides_of_midnight(spark):
    pickups = archive_frame(spark, [(1, 1, "2025-03-04 00:01:00", X, Y, 120.0, "PKP"),
                                    (2, 2, "2025-03-05 00:01:00", X, Y, 60.0, "PKP")])
    found = {r.day: tuple(r)[2:] for r in service.typical_day_backtest(pickups).collect()}
    assert found == {date(2025, 3, 3): (1, 0, None, None, None), date(2025, 3, 4): (1, 1, 60.0, 60.0, 0.0),
                     date(2025, 3, 5): (1, 1, 60.0, 60.0, 0.0)}


def test_eta_errors_use_the_next_pickup(spark):
    rows = [(1, 1, "2025-03-03 10:59:00", X, Y, 100.0, "ETA"), (2, 1, "2025-03-03 11:01:00", X, Y, 120.0, "PKP"),
            (3, 1, "2025-03-03 11:01:00", X, Y, 5.0, "ETA"), (4, 1, "2025-03-03 11:02:00", X, Y, 5.0, "ETA"),
            (5, 1, "2025-03-03 10:58:00", X, Y, float("nan"), "ETA"), (1, 1, "2025-03-03 10:59:00", X, Y, 100.0, "ETA")]
    found = service.eta_accuracy(clean_messages(archive_frame(spark, rows))).orderBy("hour_start").collect()
    assert [tuple(r)[2:] for r in found] == [(1, -20.0, 20.0, 20.0), (1, 5.0, 5.0, 5.0)]


def test_batch_latency_equals_a_loop(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    records = spark.read.parquet(f"{folder}/feed_records.parquet").collect()
    published, ranges = defaultdict(list), defaultdict(set)
    for row in spark.read.parquet(f"{folder}/live_batches.parquet").collect():
        published[row.batch_id] += [row.published_at] * (row.published_at is not None)
        ranges[row.batch_id].add((row.topic_partition, row.first_offset, row.last_offset))
    expected = []
    for batch, parts in ranges.items():
        held = [r.arrival_ts for r in records
                if any(p == r.topic_partition and a <= r.record_offset <= b for p, a, b in parts)]
        at = min(published[batch], default=None)
        delays = [(at - t).total_seconds() for t in held] if at else []
        expected.append((batch, at, len(held), sum(delays) / len(delays) if delays else None, max(delays, default=None)))
    found = jobs.live_view_batch_latency(spark, folder).drop("p90_delay_s").collect()
    assert sorted_rows(found) == sorted_rows(expected)


def test_merged_event_files_hold_every_message_in_order(spark, sf001):
    def key(r):
        return tuple((v is not None, v != v, 0 if v is None or v != v else v)
                     for v in (r.ts.replace(microsecond=0), ["REQ", "ETA", "PKP"].index(r.msg_type), r.ride_id, r.value_s,
                               r.longitude, r.latitude))
    messages = clean_messages(spark.read.parquet(f"{sf001}/ride_log.parquet")).collect()
    merged = files.merge_event_files_job(spark, sf001).orderBy("seq").collect()
    assert [r.seq for r in merged] == list(range(len(messages)))
    assert [key(r) for r in merged] == sorted(map(key, messages))


def test_store_holds_only_the_newest_results(spark, sf001):
    found = jobs.serving_store_job(spark, sf001)
    typical = typical_day_table(spark, sf001).selectExpr(
        "concat('60b-', time_bucket) AS store_key", "zone", "n", "avg_eta", "p90_eta")
    current = live.live_view_job(spark, sf001).selectExpr("'current' AS store_key", "zone", "n", "avg_eta", "p90_eta")
    assert sorted_rows(rows_of(found)) == sorted_rows(rows_of(typical) + rows_of(current))
