from ridewait.operators.validate import once_each, valid_messages
from tests.helpers import archive_frame, rows_of

ROWS = [(2, 1, "2025-03-05 00:00:02", float("nan"), None, 60.0, "ETA"), (1, 1, "2025-03-05 00:00:01", -73.98, 40.75, 62.0, "REQ"),
        (3, 1, "2025-03-05 00:00:03", -73.98, 40.75, 62.0, "pkp")]


def test_copies_are_removed_after_the_shuffle(spark):
    messages = valid_messages(archive_frame(spark, ROWS * 3))
    assert [row[0] for row in rows_of(messages, ["seq"])] == [1, 2]
    # Below the shuffle, a task would have to keep all rows of its file.
    plan = messages._jdf.queryExecution().executedPlan().toString()
    scan = plan[plan.index("Exchange"):]
    assert "Aggregate" not in scan and "Sort" not in scan


def test_a_larger_table_is_dealt_to_more_tasks(spark, tmp_path):
    rows = [(seq % 900, 1, "2025-03-05 00:00:01", -73.98, 40.75, 62.0, "REQ") for seq in range(1800)]
    archive_frame(spark, rows).coalesce(1).write.parquet(str(tmp_path / "log"))
    stored = spark.read.parquet(str(tmp_path / "log"))
    assert once_each(stored, share_bytes=256).rdd.getNumPartitions() > 8 >= once_each(stored).rdd.getNumPartitions()
    assert [row[0] for row in rows_of(once_each(stored, share_bytes=256), ["seq"])] == list(range(900))
