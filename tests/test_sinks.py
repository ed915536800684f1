import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from ridewait.jobs.archive import typical_day_job
from ridewait.plans import incremental
from ridewait.plans.incremental import build_typical_day, fold_into_typical, read_typical_day
from ridewait.plans.typical import bucket_pickups, typical_day
from ridewait.sinks.serving import delete_stale, publish_clock, write_hashes
from ridewait.session import table_root
from ridewait.sinks.snapshots import latest_snapshot, read_latest, write_snapshot
from tests.helpers import archive_frame


class FileClient:
    """A stand-in key-value store for tests: appends every call to a file."""

    def __init__(self, folder):
        self.path = os.path.join(folder, uuid.uuid4().hex)
        self.out = open(self.path, "w")

    def replace_hash(self, key, fields):
        self.out.write(json.dumps(["hash", key, fields]) + "\n")

    def delete(self, key):
        self.out.write(json.dumps(["delete", key]) + "\n")

    def publish(self, channel, message):
        self.out.write(json.dumps(["publish", channel, message]) + "\n")

    def close(self):
        self.out.close()


def calls(folder):
    out = []
    for name in os.listdir(folder):
        with open(os.path.join(folder, name)) as f:
            out.extend(json.loads(line) for line in f)
    return out


def test_serving_writes(spark, tmp_path):
    folder = str(tmp_path)
    new = spark.createDataFrame([("60b-1", {"17": "1,60.0,60.0"}), ("60b-2", {"3": "2,90.0,114.0"})],
                                "key string, fields map<string,string>")
    old = spark.createDataFrame([("60b-2", {}), ("60b-9", {})], "key string, fields map<string,string>")
    write_hashes(new, lambda: FileClient(folder))
    delete_stale(old, new, lambda: FileClient(folder))
    clock = spark.createDataFrame([(42,)], "time_bucket int")
    publish_clock(clock, lambda: FileClient(folder))
    got = sorted(map(json.dumps, calls(folder)))
    assert got == sorted(map(json.dumps, [["hash", "60b-1", {"17": "1,60.0,60.0"}],
                                          ["hash", "60b-2", {"3": "2,90.0,114.0"}],
                                          ["delete", "60b-9"], ["publish", "time", "42"]]))


def test_snapshots_replace_without_deleting(spark, tmp_path):
    root = str(tmp_path / "table")
    first = write_snapshot(spark.range(3), root)
    second = write_snapshot(spark.range(5), root)
    assert latest_snapshot(spark, root) == second and os.path.exists(first.replace("file:", ""))
    assert read_latest(spark, root).count() == 5


# Pickups of two days made up for the test, with a repeated pickup in the new day.
OLD = [(0, 1, "2013-01-07 00:43:30", -73.893, 40.885, 189.0, "PKP"),
       (1, 2, "2013-01-07 00:44:10", -73.893, 40.885, 125.0, "PKP"),
       (2, 3, "2013-01-07 10:00:00", -73.98, 40.75, 400.0, "PKP")]
NEW = [(10, 5, "2013-01-08 00:45:00", -73.893, 40.885, 180.0, "PKP"),
       (11, 6, "2013-01-08 05:00:00", -73.95, 40.78, 300.0, "PKP")]


def test_incremental_equals_rebuild_and_is_idempotent(spark, tmp_path):
    root = str(tmp_path / "store")
    old = archive_frame(spark, OLD).withColumn("pickup_key", F.col("seq").cast("string"))
    new = archive_frame(spark, NEW + NEW[:1]).withColumn("pickup_key", F.col("seq").cast("string"))
    build_typical_day(spark, old, root)
    once = fold_into_typical(spark, new, root)
    twice = fold_into_typical(spark, new, root)
    rebuild = typical_day(bucket_pickups(archive_frame(spark, OLD + NEW)))
    as_set = lambda df: sorted(tuple(r) for r in df.select("time_bucket", "zone", "n", "avg_eta", "p90_eta").collect())
    assert as_set(once) == as_set(rebuild) == as_set(twice)


def test_typical_day_job_replaces_the_stored_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    typical_day_job(spark, folder)
    second = typical_day_job(spark, folder)
    current = read_typical_day(spark, table_root(spark, "typical_day"))
    assert sorted(map(tuple, current.collect())) == sorted(map(tuple, second.collect()))
    assert read_latest(spark, table_root(spark, "typical_day_serving")).count() > 0


def test_incremental_fold_changes_only_touched_cells(spark, tmp_path):
    root = str(tmp_path / "store")
    old = archive_frame(spark, OLD).withColumn("pickup_key", F.col("seq").cast("string"))
    new = archive_frame(spark, NEW).withColumn("pickup_key", F.col("seq").cast("string"))
    before = {(r.time_bucket, r.zone): tuple(r) for r in build_typical_day(spark, old, root).collect()}
    after = {(r.time_bucket, r.zone): tuple(r) for r in fold_into_typical(spark, new, root).collect()}
    touched = {(r.time_bucket, r.zone) for r in typical_day(bucket_pickups(archive_frame(spark, NEW))).collect()}
    assert {k: v for k, v in after.items() if k not in touched} == {k: v for k, v in before.items() if k not in touched}
    assert all(after[k] != before.get(k) for k in touched)


def test_fold_that_breaks_off_anywhere_leaves_no_trace(spark, tmp_path, monkeypatch):
    def keyed(rows):
        return archive_frame(spark, rows).withColumn("pickup_key", F.col("seq").cast("string"))

    wanted = sorted(map(tuple, typical_day(bucket_pickups(archive_frame(spark, OLD + NEW))).collect()))
    write, writes = incremental.write_snapshot, []

    def breaks_off(df, root):
        if len(writes) == stop:
            raise OSError("no connection")
        writes.append(root)
        return write(df, root)

    for stop in range(5):
        root = str(tmp_path / f"store{stop}")
        before = sorted(map(tuple, build_typical_day(spark, keyed(OLD), root).collect()))
        writes.clear()
        with monkeypatch.context() as broken:
            broken.setattr(incremental, "write_snapshot", breaks_off)
            with pytest.raises(OSError):
                fold_into_typical(spark, keyed(NEW), root)
        assert sorted(map(tuple, read_typical_day(spark, root).collect())) == before
        assert sorted(map(tuple, fold_into_typical(spark, keyed(NEW), root).collect())) == wanted


def test_folding_often_merges_changes(spark, tmp_path):
    root = str(tmp_path / "store")
    rows = [(i, i, f"2013-01-{1 + i:02} 00:43:30", -73.893, 40.885, 100.0 * i, "PKP") for i in range(7)]
    frames = [archive_frame(spark, [row]).withColumn("pickup_key", F.col("seq").cast("string")) for row in rows]
    build_typical_day(spark, frames[0], root)
    for frame in frames[1:]:
        stored = fold_into_typical(spark, frame, root, merge_after=2)
    assert len(incremental._version(spark, root)["histogram"]) <= 2
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, typical_day(bucket_pickups(archive_frame(spark, rows))).collect()))
