import time
from datetime import datetime

from pyspark.sql import functions as F

from ridewait.jobs.landing import land_hourly
from ridewait.streaming.landing import HourlyArchiveWriter, hour_slice, landed_rows, read_hourly_archive

# Topic records made up for the test: two hours, a re-sent line in a later
# batch, a header and a broken line.
LINES_A = ["0,1,2025-03-10 07:59:58,-73.98,40.75,100,REQ\n", "1,1,2025-03-10 07:00:01,-73.98,40.75,98,ETA\n",
           ",ride_id,timestamp,longitude,latitude,wait_time,msg_type\n", "2,1,bad\n"]
LINES_B = ["1,1,2025-03-10 07:00:01,-73.98,40.75,98,ETA\n", "3,1,2025-03-10 08:01:40,-73.98,40.75,100,PKP\r\n"]


def land(spark, folder, name, lines, start):
    rows = [(0, start + i, datetime(2025, 3, 10, 9, 0, i), line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "topic_partition int, record_offset long, arrival_ts timestamp, line string") \
        .coalesce(1).write.parquet(f"{folder}/{name}")


def test_hourly_landing_dedupes_sorts_and_prunes(spark, tmp_path):
    folder, root = str(tmp_path / "landing"), str(tmp_path / "archive")
    land(spark, folder, "a", LINES_A, 0)
    land_hourly(spark, f"{folder}/*/*.parquet", root)
    land(spark, folder, "b", LINES_B, 10)
    land_hourly(spark, f"{folder}/*/*.parquet", root)
    archive = read_hourly_archive(spark, root)
    got = sorted((r.seq, r.hour) for r in archive.collect())
    assert got == [(0, 7), (1, 7), (3, 8)]
    files = spark.read.parquet(f"{root}/messages").withColumn("f", F.input_file_name())
    for f in {r.f for r in files.select("f").collect()}:
        times = [r.ts for r in files.where(F.col("f") == f).collect()]
        assert times == sorted(times)
    sliced = hour_slice(archive, datetime(2025, 3, 10, 8), datetime(2025, 3, 10, 9))
    assert [r.seq for r in sliced.collect()] == [3]
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "hour" in plan


def test_retried_batch_overwrites(spark, tmp_path):
    root = str(tmp_path / "archive")
    records = spark.createDataFrame([(0, 0, datetime(2025, 3, 10, 9), LINES_A[0])],
                                    "topic_partition int, record_offset long, arrival_ts timestamp, line string")
    writer = HourlyArchiveWriter(root)
    batch = landed_rows(records)
    writer(batch, 0)
    writer(batch, 0)
    assert read_hourly_archive(spark, root).count() == 1


def test_archive_without_messages_is_empty_and_can_start(spark, tmp_path):
    root = tmp_path / "archive"
    assert read_hourly_archive(spark, str(root)).count() == 0
    (root / "messages").mkdir(parents=True)  # as a first batch leaves it that stopped while writing
    records = spark.createDataFrame([(0, 0, datetime(2025, 3, 10, 9), LINES_A[0])],
                                    "topic_partition int, record_offset long, arrival_ts timestamp, line string")
    HourlyArchiveWriter(str(root))(landed_rows(records), 0)
    assert read_hourly_archive(spark, str(root)).count() == 1


def test_hour_slice_is_utc_whatever_the_local_zone(spark, tmp_path, monkeypatch):
    records = spark.createDataFrame([(0, 0, None, LINES_A[0])],
                                    "topic_partition int, record_offset long, arrival_ts timestamp, line string")
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert hour_slice(landed_rows(records), datetime(2025, 3, 10, 7), datetime(2025, 3, 10, 8)).count() == 1
    finally:
        monkeypatch.undo()
        time.tzset()
