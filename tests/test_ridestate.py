from datetime import datetime, timedelta

from hypothesis import given, settings, strategies as st

from ridewait.operators.ridestate import event_order, ride_states, state_partials, merge_partials, resolve_state
from ridewait.plans.history import outstanding_by_minute

T0 = datetime(2013, 1, 7, 23, 58, 0)
RANK = {"REQ": 0, "ETA": 1, "PKP": 2}


def plain_fold(messages):
    """The plain definition: fold each ride's messages one by one, in order."""
    state = {}
    for m in sorted(messages, key=lambda m: (m["ts"], RANK[m["msg_type"]], m["seq"])):
        ride = m["ride_id"]
        if m["msg_type"] == "PKP":
            state.pop(ride, None)
        elif ride in state:
            zone, eta = state[ride]
            state[ride] = (m["zone"] if m["zone"] is not None else zone, m["eta_s"])
        else:
            state[ride] = (m["zone"], m["eta_s"])
    return {r: v for r, v in state.items()}


def frame(spark, messages):
    return spark.createDataFrame(
        [(m["seq"], m["ride_id"], m["ts"], m["msg_type"], m["zone"], m["eta_s"]) for m in messages],
        "seq long, ride_id long, ts timestamp, msg_type string, zone int, eta_s double")


message = st.fixed_dictionaries({
    "ride_id": st.integers(0, 5),
    "ts": st.integers(0, 30).map(lambda s: T0 + timedelta(seconds=s)),
    "msg_type": st.sampled_from(["REQ", "ETA", "PKP"]),
    "zone": st.one_of(st.none(), st.integers(0, 3)),
    "eta_s": st.integers(0, 9).map(float),
})


@settings(max_examples=25, deadline=None)
@given(st.lists(message, max_size=40))
def test_fold_equals_plain_fold(spark, messages):
    for seq, m in enumerate(messages):
        m["seq"] = seq
        if m["msg_type"] == "PKP":
            m["eta_s"] = None
    got = {r.ride_id: (r.zone, r.eta_s) for r in ride_states(frame(spark, messages), event_order()).collect()}
    assert got == plain_fold(messages)


def test_partials_merge_across_disjoint_sets(spark):
    # One ride: request, update without zone, then a pickup that arrives in the second set.
    msgs = [
        {"seq": 0, "ride_id": 1, "ts": T0, "msg_type": "REQ", "zone": 267, "eta_s": 100.0},
        {"seq": 5, "ride_id": 1, "ts": T0 + timedelta(seconds=60), "msg_type": "ETA", "zone": None, "eta_s": 40.0},
        {"seq": 8, "ride_id": 1, "ts": T0 + timedelta(seconds=100), "msg_type": "PKP", "zone": 267, "eta_s": None},
    ]
    first = state_partials(frame(spark, msgs[:2]), event_order())
    assert [tuple(r) for r in resolve_state(first).collect()] == [(1, 267, 40.0)]
    both = merge_partials(first.unionByName(state_partials(frame(spark, msgs[2:]), event_order())))
    assert resolve_state(both).count() == 0


def test_late_update_after_pickup_is_ignored_in_event_order(spark):
    msgs = [
        {"seq": 2, "ride_id": 3, "ts": T0 + timedelta(seconds=2), "msg_type": "REQ", "zone": 211, "eta_s": 30.0},
        {"seq": 4, "ride_id": 3, "ts": T0 + timedelta(seconds=32), "msg_type": "PKP", "zone": 211, "eta_s": None},
        {"seq": 7, "ride_id": 3, "ts": T0 + timedelta(seconds=30), "msg_type": "ETA", "zone": 211, "eta_s": 2.0},
    ]
    assert ride_states(frame(spark, msgs), event_order()).count() == 0


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(-120, 600), st.integers(0, 400), st.one_of(st.none(), st.integers(0, 2))),
                min_size=1, max_size=25))
def test_outstanding_by_minute_matches_brute_force(spark, rides):
    start, n = T0, 8
    rows = []
    for ride, (r, wait, zone) in enumerate(rides):
        rows.append((2 * ride, ride, T0 + timedelta(seconds=r), "REQ", zone))
        rows.append((2 * ride + 1, ride, T0 + timedelta(seconds=r + wait), "PKP", zone))
    df = spark.createDataFrame(rows, "seq long, ride_id long, ts timestamp, msg_type string, zone int")
    got = {(r.minute_start, r.zone): r.waiting for r in outstanding_by_minute(df, start, n).collect()}
    want = {}
    for r, wait, zone in rides:
        for i in range(n):
            t = start + timedelta(minutes=i)
            if zone is not None and T0 + timedelta(seconds=r) <= t < T0 + timedelta(seconds=r + wait):
                want[(t, zone)] = want.get((t, zone), 0) + 1
    assert got == want
