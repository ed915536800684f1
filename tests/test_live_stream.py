import pytest
from pyspark.sql import functions as F

import pandas as pd
import pyarrow as pa

from ridewait.streaming.state import fold_rides, newest_messages
from ridewait.jobs.live import run_live_view
from ridewait.sinks.batches import batch_ids, batch_path
from ridewait.streaming import live

# Three micro-batches of topic lines made up for the test.  Ride 4 starts
# outside the grid; ride 3's ETA at 23:58:30 arrives after its pickup.
BATCHES = [
    ["0,1,2013-01-07 23:58:00,-73.98,40.75,100,REQ\n",
     "1,2,2013-01-07 23:58:01,-73.98,40.75,50,REQ\n",
     "2,3,2013-01-07 23:58:02,-73.95,40.78,30,REQ\n",
     "3,4,2013-01-07 23:58:03,0.0,0.0,80,REQ\n",
     "junk line\n"],
    ["4,3,2013-01-07 23:58:32,-73.95,40.78,30,PKP\n",
     "5,1,2013-01-07 23:59:00,0.0,0.0,40,ETA\n",
     "6,4,2013-01-07 23:59:03,-73.98,40.75,20,ETA\n"],
    ["7,3,2013-01-07 23:58:30,-73.95,40.78,2,ETA\n",
     "8,1,2013-01-07 23:59:40,-73.98,40.75,100,PKP\n",
     "9,2,2013-01-08 00:00:05,-73.98,40.75,124,PKP\n"],
]


def land(spark, folder, index):
    offset = sum(len(b) for b in BATCHES[:index])
    rows = [(0, offset + i, None, line) for i, line in enumerate(BATCHES[index])]
    df = spark.createDataFrame(rows, "topic_partition int, record_offset long, arrival_ts timestamp, line string")
    df = df.withColumn("arrival_ts", F.timestamp_add("SECOND", F.col("record_offset").cast("int"),
                                                     F.lit("2013-01-08 01:00:00").cast("timestamp")))
    df.coalesce(1).write.parquet(f"{folder}/b{index}")


def stats(spark, root, batch):
    rows = spark.read.parquet(batch_path(root, "stats", batch)).collect()
    return {r.zone: (r.n, round(r.avg_eta, 6), r.p90_eta) for r in rows}


def run(spark, tmp_path, order, stop_after=None):
    folder, root = str(tmp_path / "landing"), str(tmp_path / f"live-{order}")
    pattern = f"{folder}/*/*.parquet"
    for i in range(len(BATCHES)):
        land(spark, folder, i)
        if stop_after is not None and i == stop_after:
            run_live_view(spark, pattern, root, order, max_files_per_trigger=1)
    run_live_view(spark, pattern, root, order, max_files_per_trigger=1)
    return root


@pytest.mark.parametrize("stop_after", [None, 0])
def test_event_order_batches(spark, tmp_path, stop_after):
    root = run(spark, tmp_path, "event", stop_after)
    ids = batch_ids(spark, root, "stats")
    assert len(ids) == 3
    assert stats(spark, root, ids[0]) == {211: (1, 30.0, 30.0), 267: (2, 75.0, 95.0)}
    assert stats(spark, root, ids[1]) == {267: (3, 36.666667, 48.0)}
    assert stats(spark, root, ids[2]) == {267: (1, 20.0, 20.0)}
    clocks = live.clock_channel(spark, root).orderBy("batch_id").collect()
    assert [c.time_bucket for c in clocks] == [1438, 1439, 0]
    assert clocks[-1].max_bucket == 1439
    serving = spark.read.parquet(batch_path(root, "serving", ids[1])).first()
    assert serving.key == "current" and list(serving.fields) == ["267"]
    assert [tuple(r) for r in live.ride_state(spark, root).collect()] == [(4, 267, 20.0)]
    assert live.compact_changes(spark, root) == ids[-1]
    assert live.compact_changes(spark, root) == ids[-1]
    assert [tuple(r) for r in live.ride_state(spark, root).collect()] == [(4, 267, 20.0)]
    rejects = spark.read.parquet(f"{root}/rejects").collect()
    assert [(r.record_offset, r.reason) for r in rejects] == [(4, "too_few_fields")]


def test_arrival_order_revives_ride(spark, tmp_path):
    root = run(spark, tmp_path, "arrival")
    final = live.live_stats(spark, root).collect()
    assert {r.zone: (r.n, r.avg_eta, r.p90_eta) for r in final} == {211: (1, 2.0, 2.0), 267: (1, 20.0, 20.0)}


def test_empty_snapshot_when_last_ride_is_picked_up(spark, tmp_path):
    folder, root = str(tmp_path / "landing"), str(tmp_path / "live")
    rows = [(0, 0, None, "0,1,2013-01-07 10:00:00,-73.98,40.75,100,REQ\n"),
            (0, 1, None, "1,1,2013-01-07 10:01:40,-73.98,40.75,100,PKP\n")]
    df = spark.createDataFrame(rows, "topic_partition int, record_offset long, arrival_ts timestamp, line string")
    df.limit(1).coalesce(1).write.parquet(f"{folder}/a")
    df.where("record_offset = 1").coalesce(1).write.parquet(f"{folder}/b")
    run_live_view(spark, f"{folder}/*/*.parquet", root, max_files_per_trigger=1)
    assert live.live_stats(spark, root).count() == 0
    assert live.serving_current(spark, root).first().fields == {}


def test_a_hot_ride_reaches_the_state_as_a_few_rows():
    n = 1000
    ts = [1_000_000 * i for i in range(n)]
    batch = pa.RecordBatch.from_pydict({
        "ride_id": [7] * n + [8], "is_pkp": [False] * n + [True], "zone": [5] * (n - 1) + [None, 5],
        "eta_s": [1.0] * (n + 1), "o_t": [*ts, 3], "o_r": [1] * n + [2], "o_s": [*range(n), 0], "ts_us": [*ts, 3]})
    rows = next(newest_messages(iter([batch]))).to_pylist()
    # The newest update with a zone, the newest update, and the first row of the latest minute.
    assert [(r["ride_id"], r["o_s"]) for r in rows] == [(7, 960), (7, n - 2), (7, n - 1), (8, 0)]


def test_a_ride_in_many_input_batches_reaches_the_state_once():
    batches = [pa.RecordBatch.from_pydict({
        "ride_id": [7], "is_pkp": [False], "zone": [5], "eta_s": [60.0 - i], "o_t": [i], "o_r": [1], "o_s": [i], "ts_us": [i]})
        for i in range(50)]
    # The newest update, and the first row of the latest minute.
    assert [r["o_s"] for out in newest_messages(iter(batches)) for r in out.to_pylist()] == [0, 49]


def test_serving_values_parse_back_to_statistics(spark, tmp_path):
    root = run(spark, tmp_path, "event")
    for batch in batch_ids(spark, root, "serving"):
        fields = spark.read.parquet(batch_path(root, "serving", batch)).first().fields
        parsed = {int(z): (int(v.split(",")[0]), round(float(v.split(",")[1]), 6), float(v.split(",")[2]))
                  for z, v in fields.items()}
        assert parsed == stats(spark, root, batch)


def test_approximate_percentile_within_rank_bound(spark):
    # A histogram of outstanding rides: zone, ETA and how many rides have it.
    rows = [(z, float(e), (e * 7 + z) % 5 + 1) for z in range(3) for e in range(1, 400, 3)]
    hist = spark.createDataFrame(rows, "zone int, eta_s double, weight bigint")
    approx = {r.zone: r for r in live.zone_histogram_stats(hist, approx=True).collect()}
    exact = {r.zone: r for r in live.zone_histogram_stats(hist).collect()}
    for z in range(3):
        xs = sorted(e for zz, e, w in rows if zz == z for _ in range(w))
        n = len(xs)
        lo, hi = max(1, int(0.89 * n)), min(n, -(-91 * n // 100))
        assert approx[z].n == exact[z].n == n
        assert abs(approx[z].avg_eta - exact[z].avg_eta) < 1e-9
        assert xs[lo - 1] <= approx[z].p90_eta <= xs[hi - 1]


def test_automatic_compaction_keeps_ride_state(spark, tmp_path):
    folder, root = str(tmp_path / "landing"), str(tmp_path / "live")
    for i in range(len(BATCHES)):
        land(spark, folder, i)
    run_live_view(spark, f"{folder}/*/*.parquet", root, max_files_per_trigger=1, compact_every=2)
    assert batch_ids(spark, root, "compacted") == [2]
    assert [tuple(r) for r in live.ride_state(spark, root).collect()] == [(4, 267, 20.0)]


def test_batch_without_accepted_records_keeps_statistics_and_clock(spark, tmp_path):
    folder, root = str(tmp_path / "landing"), str(tmp_path / "live")
    for i in range(len(BATCHES)):
        land(spark, folder, i)
    # A fourth batch holding only a broken line, made up for the test.
    spark.createDataFrame([(0, 99, None, "not a message\n")],
                          "topic_partition int, record_offset long, arrival_ts timestamp, line string") \
        .coalesce(1).write.parquet(f"{folder}/b3")
    run_live_view(spark, f"{folder}/*/*.parquet", root, max_files_per_trigger=1)
    ids = batch_ids(spark, root, "stats")
    assert len(ids) == 4
    assert stats(spark, root, ids[3]) == stats(spark, root, ids[2]) == {267: (1, 20.0, 20.0)}
    clocks = live.clock_channel(spark, root).orderBy("batch_id").collect()
    assert [c.time_bucket for c in clocks] == [1438, 1439, 0, 0]


class BlockState:
    """Keeps what the state function stores, as the stream's state does."""
    exists = False

    def update(self, value):
        self.exists, self.get = True, value


def test_one_call_folds_all_rides_of_a_block():
    def fold(rows):
        names = ["ride_id", "is_pkp", "zone", "eta_s", "o_t", "o_r", "o_s", "ts_us"]
        changes = pd.concat(fold_rides((0,), iter([pd.DataFrame(rows, columns=names)]), state))
        changes = changes[changes.weight != 0]
        return sorted(zip(changes.ride_id, changes.zone.fillna(-1), changes.eta_s, changes.weight))

    state = BlockState()
    assert fold([(1, False, 5.0, 60.0, 10, 0, 0, 10), (2, False, None, 90.0, 11, 0, 1, 11),
                 (1, False, None, 58.0, 12, 1, 2, 12)]) == [(1, 5, 58.0, 1), (2, -1, 90.0, 1)]
    assert fold([(2, True, 5.0, None, 20, 2, 3, 20)]) == [(2, -1, 90.0, -1)]
    assert fold([(2, False, 5.0, 30.0, 19, 1, 4, 19)]) == []
    # Stored as bytes: as rows, a block took longer to hand over than to fold.
    assert isinstance(state.get[0], bytes)
