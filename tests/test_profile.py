from hypothesis import given, settings, strategies as st

from ridewait.operators.validate import valid_messages
from ridewait.plans.profile import late_messages, log_head, sequence_gaps
from tests.helpers import archive_frame, rows_of


def brute_gaps(values):
    present = sorted(set(values))
    gaps, run = [], None
    for v in range(present[0], present[-1] + 1) if present else []:
        if v not in present:
            run = [v, v] if run is None else [run[0], v]
        elif run is not None:
            gaps.append((run[0], run[1], run[1] - run[0] + 1))
            run = None
    return gaps


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(-40, 200), max_size=120), st.integers(1, 4))
def test_sequence_gaps_match_brute_force(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "seq long").repartition(parts)
    got = sorted(tuple(r) for r in sequence_gaps(df, block_size=8).collect())
    assert got == brute_gaps(values)


def test_late_messages_of_a_ride_that_sends_most(spark):
    rows = [(seq, 7 if seq % 10 else seq, f"2025-03-05 00:00:{seq * 37 % 60:02d}", -73.98, 40.75, 60.0,
             "PKP" if seq % 9 == 4 else ("REQ", "ETA")[seq % 2]) for seq in range(200)]
    rows += rows[30:60]
    messages = archive_frame(spark, rows)
    late = late_messages(messages)
    expected = set()
    for seq, ride, at, *_, kind in rows:
        second = int(at[-2:])
        pickups = [(s, int(t[-2:]) - second) for s, r, t, *_, k in rows
                   if k == "PKP" and r == ride and s < seq and int(t[-2:]) >= second]
        if kind != "PKP" and pickups:
            expected.add((seq, ride, kind, *min(pickups)))
    got = rows_of(late.select("seq", "ride_id", "msg_type", "pkp_seq", "lag_s"))
    assert sorted(got) == sorted(expected) and len(got) > 50
    # The ride's messages are dealt to several groups, so they needn't fit in one task.
    assert "_share" in late._jdf.queryExecution().optimizedPlan().toString()


def test_log_head_of_messages_that_landed_often(spark):
    rows = [(seq, 7, f"2025-03-05 00:00:{59 - seq:02d}", -73.98, 40.75, 60.0, "ETA") for seq in range(20)]
    head = log_head(valid_messages(archive_frame(spark, rows * 6)))
    assert rows_of(head.select("rank", "seq")) == [(1, 19), (2, 18), (3, 17), (4, 16), (5, 15)]
    # Copies are removed after the shuffle, so no task keeps all rows of its file.
    plan = head._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan
