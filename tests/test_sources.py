import os
from datetime import datetime

from ridewait.sinks.topic import kafka_rows, topic_records as to_topic
from ridewait.sources.tables import (
    FEED_SCHEMA, one_file_glob, read_archive_json, read_events_csv, read_text_log, read_trips_csv, topic_records,
)


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_trips_csv_by_column_name(spark, tmp_path):
    # Columns in another order, plus ones the reader ignores.
    write(str(tmp_path / "trips" / "a.csv"),
          "vendor_id,pickup_latitude,medallion,pickup_datetime,hack_license,pickup_longitude,rate_code\n"
          "VTX,40.75,ABC,2013-01-07 00:43:30,H1,-73.98,1\n"
          "KMR,,DEF,2013-01-07 01:00:00,H2,,5\n")
    rows = read_trips_csv(spark, str(tmp_path / "trips")).orderBy("medallion").collect()
    assert rows[0].medallion == "ABC" and rows[0].pickup_longitude == -73.98
    assert rows[0].pickup_datetime == datetime(2013, 1, 7, 0, 43, 30)
    assert rows[1].pickup_latitude is None


def test_events_csv_headerless(spark, tmp_path):
    write(str(tmp_path / "ev" / "a.csv"), "4,2013-01-07 00:01:05,-73.98,40.75,200\n")
    row = read_events_csv(spark, str(tmp_path / "ev")).first()
    assert tuple(row) == (4, datetime(2013, 1, 7, 0, 1, 5), -73.98, 40.75, 200)


def test_archive_json_with_hour_folders(spark, tmp_path):
    write(str(tmp_path / "arch" / "year=2013" / "month=1" / "day=7" / "hour=0" / "a.json"),
          '{"seq": 2, "ride_id": 1, "ts": "2013-01-07T00:43:30Z", "longitude": -73.893, '
          '"latitude": 40.885, "value_s": 189.0, "msg_type": "PKP"}\n')
    df = read_archive_json(spark, str(tmp_path / "arch"))
    row = df.first()
    assert row.seq == 2 and row.msg_type == "PKP" and row.hour == 0
    assert df.where("hour = 0 AND day = 7").count() == 1


def test_text_log_and_one_file_glob(spark, tmp_path):
    write(str(tmp_path / "log" / "part.csv"), ",ride_id,timestamp\n0,4,2013-01-07 00:01:05\n")
    assert [r.line for r in read_text_log(spark, str(tmp_path / "log")).collect()][1] == "0,4,2013-01-07 00:01:05"
    assert one_file_glob("/a/b/t.parquet") == "/a/b/t.parquet"[:-1] + "[t]"


def test_kafka_records_map_to_feed_records(spark):
    # A record laid out like the Kafka source's rows, made up for the test.
    kafka = spark.createDataFrame(
        [(b"1", bytearray(b"0,1,2013-01-07 00:40:21,-73.893,40.885,189,REQ\n"), "rides", 3, 17,
          datetime(2013, 1, 7, 0, 40, 22), 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
        "timestampType int")
    feed = topic_records(kafka)
    assert feed.schema == FEED_SCHEMA
    assert tuple(feed.first()) == (3, 17, datetime(2013, 1, 7, 0, 40, 22),
                                   "0,1,2013-01-07 00:40:21,-73.893,40.885,189,REQ\n")
    archive = spark.createDataFrame([(0, 1, datetime(2013, 1, 7, 0, 40, 21), -73.893, 40.885, 189.0, "REQ")],
                                    "seq long, ride_id long, ts timestamp, longitude double, latitude double, "
                                    "value_s double, msg_type string")
    row = kafka_rows(to_topic(archive)).first()
    assert row.key == "1" and row.value == "0,1,2013-01-07 00:40:21,-73.893,40.885,189.0,REQ"
