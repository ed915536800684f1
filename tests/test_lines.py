import pytest

from ridewait.operators.lines import accepted_messages, classify_lines, rejected_lines

# Topic lines made up for the test: valid ones with both line ends, a header,
# and one broken line for each reject reason.
LINES = [
    ("0,4,2013-01-07 00:01:05,-73.98,40.75,200,PKP\n", None),
    ("1,1,2013-01-07 00:40:21,-73.893,40.885,189,REQ\r\n", None),
    ("2,1,2013-01-07 00:43:30,-73.893,40.885,12.5,PKP", None),
    ("x,1,2013-01-07 00:43:30,NaN,40.885,3,ETA\n", None),
    ("3,1,2013-01-07 00:43:30,-73.893,40.885,3,ETA,extra,fields\n", None),
    (",ride_id,timestamp,longitude,latitude,wait_time,msg_type\n", "header"),
    ("", "too_few_fields"),
    ("\n", "too_few_fields"),
    ("5,7,2013-01-07 00:44:20,-73.893\n", "too_few_fields"),
    ("5,abc,2013-01-07 00:44:20,-73.893,40.885,59,PKP\n", "bad_ride_id"),
    ("6,7,2013-01-07 25:44:20,-73.893,40.885,59,PKP\n", "bad_time"),
    ("6,7,2013-02-30 10:44:20,-73.893,40.885,59,PKP\n", "bad_time"),
    ("7,7,2013-01-07 00:44:20,abc,40.885,59,PKP\n", "bad_number"),
    ("8,7,2013-01-07 00:44:20,-73.893,,59,PKP\n", "bad_number"),
    ("9,7,2013-01-07 00:44:20,-73.893,40.885,1e3x,PKP\n", "bad_number"),
    ("10,7,2013-01-07 00:44:20,-73.893,40.885,59,XYZ\n", "bad_type"),
    ("11,7,2013-01-07 00:44:20,-73.893,40.885,59,pkp\n", "bad_type"),
    ("12,7,2013-01-07 00:44:20,-73.893,40.885,59, PKP\n", "bad_type"),
    ("13,7,2013-01-07 00:44:20,-73.893,40.885,59,PKP\n\n", "bad_type"),
]


@pytest.fixture()
def records(spark):
    return spark.createDataFrame([(0, i, line) for i, (line, _) in enumerate(LINES)],
                                 "topic_partition int, record_offset long, line string")


def test_reject_reasons(records):
    rejected = {r.record_offset: r.reason for r in
                rejected_lines(classify_lines(records), keep=("record_offset",)).collect()}
    expected = {i: why for i, (_, why) in enumerate(LINES) if why not in (None, "header")}
    assert rejected == expected


def test_accepted_messages_typed(records):
    got = accepted_messages(classify_lines(records), keep=("record_offset",)).orderBy("record_offset").collect()
    assert [r.record_offset for r in got] == [0, 1, 2, 3, 4]
    assert got[2].value_s == 12.5 and got[2].msg_type == "PKP"
    assert got[3].seq is None and got[3].longitude != got[3].longitude
    assert got[1].ride_id == 1 and got[1].ts.isoformat() == "2013-01-07T00:40:21"


def test_strict_mode_fails_on_first_reject(records):
    with pytest.raises(Exception, match="rejected message line"):
        accepted_messages(classify_lines(records), strict=True).collect()


def test_strict_mode_passes_clean_input(spark):
    clean = spark.createDataFrame([("1,1,2013-01-07 00:40:21,-73.893,40.885,189,REQ\n",)], "line string")
    assert accepted_messages(classify_lines(clean), strict=True).count() == 1


def test_numbers_with_suffixes_are_rejected_and_the_line_is_split_once(spark):
    lines = [f"0,1,2025-03-10 07:00:00,-73.98,40.75,{value},ETA" for value in ("12d", "12f", "0x1p3", "12", "1e3", "NaN")]
    df = classify_lines(spark.createDataFrame([(line,) for line in lines], "line string"))
    assert [r.reason for r in df.collect()] == ["bad_number"] * 3 + [None] * 3
    accepted = accepted_messages(df)
    assert accepted._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
