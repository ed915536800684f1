from datetime import datetime, timedelta

from pyspark.sql import functions as F

from ridewait.operators.numbering import number_rows
from ridewait.plans.replay import (
    LOG_CSV_HEADER, eta_updates, log_lines, message_log, replay_state_at, request_pickup_events, trips_in_day,
)
from ridewait.jobs.trips import read_log_csv
from ridewait.sinks.text import write_single_header_text

PICKUP = datetime(2013, 1, 7, 0, 0, 10)


def rides(spark, waits):
    return spark.createDataFrame(
        [(i, PICKUP - timedelta(seconds=w), PICKUP, -73.98, 40.75, w) for i, w in enumerate(waits)],
        "ride_id long, request_ts timestamp, pickup_ts timestamp, longitude double, latitude double, wait_s int")


def test_lifecycle_messages(spark):
    log = message_log(rides(spark, [0, 2, 3, 6]))
    got = {}
    for r in log.collect():
        got.setdefault(r.ride_id, []).append(f"{r.msg_type}@{r.ts.second}={int(r.value_s)}")
    order = ["REQ", "ETA", "PKP"]
    got = {k: sorted(v, key=lambda s: (int(s.split("@")[1].split("=")[0]), order.index(s[:3])))
           for k, v in got.items()}
    assert got == {
        0: ["REQ@10=0", "PKP@10=0"],
        1: ["REQ@8=2", "PKP@10=2"],
        2: ["REQ@7=3", "ETA@9=1", "PKP@10=3"],
        3: ["REQ@4=6", "ETA@6=4", "ETA@8=2", "PKP@10=6"],
    }


def test_log_numbering_is_gap_free_and_ordered(spark):
    log = message_log(rides(spark, [0, 2, 3, 6, 7, 1]))
    rows = sorted(log.collect(), key=lambda r: r.seq)
    assert [r.seq for r in rows] == list(range(len(rows)))
    keys = [(r.ts, ["REQ", "ETA", "PKP"].index(r.msg_type), r.ride_id) for r in rows]
    assert keys == sorted(keys)


def test_number_rows_matches_brute_force(spark):
    df = spark.range(500).select((F.col("id") % 7).alias("b"), ((F.col("id") * 37) % 101).alias("v"))
    numbered = number_rows(df, "pos", ["b"], [F.col("v")]).collect()
    expected = sorted(numbered, key=lambda r: (r.b, r.v))
    assert sorted(r.pos for r in numbered) == list(range(500))
    assert [(r.b, r.v) for r in sorted(numbered, key=lambda r: r.pos)] == [(r.b, r.v) for r in expected]


def test_events_and_updates(spark):
    rs = rides(spark, [0, 3])
    assert request_pickup_events(rs).count() == 4
    upd = eta_updates(rs).collect()
    assert [(u.ride_id, u.ts.second, u.eta_s) for u in upd] == [(1, 9, 1)]


def test_day_filter_excludes_both_midnights(spark):
    trips = spark.createDataFrame(
        [("A", "h", datetime(2025, 2, 24, 0, 0, 0), 1.0, 2.0), ("B", "h", datetime(2025, 2, 24, 0, 0, 1), None, None),
         ("C", "h", datetime(2025, 2, 25, 0, 0, 0), 1.0, 2.0), ("D", "h", None, 1.0, 2.0)],
        "medallion string, hack_license string, pickup_datetime timestamp, pickup_longitude double, "
        "pickup_latitude double")
    got = trips_in_day(trips, "2025-02-24 00:00:00", "2025-02-25 00:00:00").collect()
    assert [r.medallion for r in got] == ["B"] and got[0].longitude is None


def test_csv_round_trip_single_header(spark, tmp_path):
    log = message_log(rides(spark, [0, 3, 6]))
    path = str(tmp_path / "csv")
    write_single_header_text(log_lines(log), LOG_CSV_HEADER, path)
    text = [r.value for r in spark.read.text(path).collect()]
    assert sum(1 for t in text if t == LOG_CSV_HEADER) == 1
    back = read_log_csv(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, log.collect()))


def test_closed_form_state_matches_log_fold(spark):
    rs = rides(spark, [0, 3, 6, 7, 1])
    for second in range(0, 12):
        as_of = PICKUP - timedelta(seconds=10) + timedelta(seconds=second)
        got = {(r.ride_id, r.eta_s) for r in replay_state_at(rs, as_of).collect()}
        log = message_log(rs).where(F.col("ts") <= F.lit(as_of)).collect()
        state = {}
        for m in sorted(log, key=lambda m: m.seq):
            if m.msg_type == "PKP":
                state.pop(m.ride_id, None)
            else:
                state[m.ride_id] = m.value_s
        assert got == set(state.items()), second
