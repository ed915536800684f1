from datetime import datetime

import pytest

from ridewait.sources.tables import FEED_SCHEMA, read_feed_stream
from ridewait.streaming.comparison import publish_typical_day, service_labels, start_comparison
from ridewait.streaming.live import run_until_caught_up
from tests.test_live_stream import BATCHES

TYPICAL = "time_bucket int, zone int, n bigint, avg_eta double, p90_eta double"
# What the three minutes of made-up records leave: ride 3 is gone after the first, rides 1 and 2 after the second.
EXPECTED = [
    (datetime(2013, 1, 8, 1, 0), 211, 1438, 1, 30.0, 30.0, None, None, "no_baseline"),
    (datetime(2013, 1, 8, 1, 0), 267, 1438, 2, 75.0, 95.0, 60.0, 15.0, "worse"),
    (datetime(2013, 1, 8, 1, 1), 267, 1439, 3, 110 / 3, 48.0, 110 / 3, 0.0, "same"),
    (datetime(2013, 1, 8, 1, 2), 267, 0, 1, 20.0, 20.0, 90.0, -70.0, "better"),
]


def land(spark, folder, minutes):
    rows = [(0, 100 * i + k, datetime(2013, 1, 8, 1, i, k), line) for i in minutes for k, line in enumerate(BATCHES[i])]
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(f"{folder}/m{minutes[0]}")


def catch_up(spark, folder, root):
    run_until_caught_up([start_comparison(read_feed_stream(spark, f"{folder}/*/*.parquet", 1), root, {"availableNow": True})])


def labels(spark, root):
    columns = ["batch_minute", "zone", "clock_bucket", "n", "avg_eta", "p90_eta", "typ_avg", "avg_diff", "label"]
    return [tuple(r) for r in service_labels(spark, root).select(columns).orderBy("batch_minute", "zone").collect()]


@pytest.mark.parametrize("landings", [[[0, 1, 2]], [[0], [1], [2]], [[0, 1], [2]]])
def test_labels_do_not_depend_on_how_minutes_arrive(spark, tmp_path, landings):
    folder, root = str(tmp_path / "landing"), str(tmp_path / "comparison")
    first = spark.createDataFrame([(1438, 267, 4, 60.0, 80.0), (0, 267, 1, 5.0, 5.0)], TYPICAL)
    publish_typical_day(first, root, datetime(1970, 1, 1))
    rebuilt = spark.createDataFrame([(1439, 267, 3, 110 / 3, 48.0), (0, 267, 2, 90.0, 90.0)], TYPICAL)
    if len(landings[0]) > 1:
        publish_typical_day(rebuilt, root, datetime(2013, 1, 8, 1, 1))
    for i, minutes in enumerate(landings):
        land(spark, folder, minutes)
        catch_up(spark, folder, root)  # every landing starts the stream again from its checkpoint
        if i == 0 and len(minutes) == 1:
            publish_typical_day(rebuilt, root, datetime(2013, 1, 8, 1, 1))
    assert labels(spark, root) == EXPECTED


def test_minutes_without_messages_repeat_the_state(spark, tmp_path):
    folder, root = str(tmp_path / "landing"), str(tmp_path / "comparison")
    land(spark, folder, [0])
    broken = [(1, 7, datetime(2013, 1, 8, 3, 30), "junk line"), (1, 8, datetime(2013, 1, 8, 3, 30), None)]
    spark.createDataFrame(broken, FEED_SCHEMA).write.parquet(f"{folder}/later")
    catch_up(spark, folder, root)
    rows = labels(spark, root)
    assert [r[0] for r in rows] == [datetime(2013, 1, 8, 1, 0)] * 2 + [datetime(2013, 1, 8, 3, 30)] * 2
    assert [r[1:] for r in rows[:2]] == [r[1:] for r in rows[2:]]
    assert service_labels(spark, str(tmp_path / "none")).count() == 0
