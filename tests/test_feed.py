from datetime import datetime, timedelta

from hypothesis import given, settings, strategies as st

from ridewait.plans.feed import arrival_disorder

T0 = datetime(2025, 3, 10, 8, 0, 0)


def line(seconds: int | None) -> str:
    # Message lines made up for the test; None makes a broken line.
    if seconds is None:
        return "junk\n"
    ts = (T0 + timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")
    return f"1,7,{ts},-73.98,40.75,60,ETA\n"


def brute(records):
    out = {}
    for p in sorted({r[0] for r in records}):
        rows = sorted((r for r in records if r[0] == p), key=lambda r: r[1])
        best, late, lag, accepted = None, 0, 0, 0
        for _, _, secs in rows:
            if secs is None:
                continue
            accepted += 1
            if best is not None and secs < best:
                late += 1
                lag = max(lag, best - secs)
            best = secs if best is None else max(best, secs)
        out[p] = (p, len(rows), accepted, late, lag)
    return out


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.one_of(st.none(), st.integers(0, 50))), min_size=1, max_size=60))
def test_arrival_disorder_matches_brute_force(spark, items):
    records = [(p, i, secs) for i, (p, secs) in enumerate(items)]
    df = spark.createDataFrame([(p, o, T0, line(s)) for p, o, s in records],
                               "topic_partition int, record_offset long, arrival_ts timestamp, line string")
    got = {r.topic_partition: tuple(r) for r in arrival_disorder(df, block_size=4).collect()}
    assert got == brute(records)
