from datetime import datetime, timedelta

from ridewait.plans.bookings import booked_rides, supply_gap, true_waits

# Bookings and trips made up for the test; the point lies in zone 267, (0, 0) in none.
POINT = (-73.98, 40.75)
NOON = datetime(2025, 2, 24, 12)
BOOKINGS = "booking_id long, requested_at timestamp, longitude double, latitude double, picked_up_at timestamp, cancelled_at timestamp"
TRIPS = ("medallion string, pickup_datetime timestamp, dropoff_datetime timestamp, dropoff_longitude double, "
         "dropoff_latitude double")


def at(seconds):
    return None if seconds is None else NOON + timedelta(seconds=seconds)


def booked(spark, rows, point=POINT):
    return spark.createDataFrame([(i, at(r), *point, at(p), at(c)) for i, r, p, c in rows], BOOKINGS)


def test_riders_who_gave_up_count_as_still_waiting(spark):
    rows = [(1, 0, 100, None), (2, 0, None, 150), (3, 0, 200, None), (4, 0, 300, None), (4, 0, 300, None),
            (5, 0, None, None), (6, None, 50, None), (7, 90, 10, None), (8, 0, 20_000, None)]
    # After 100 s 3/4 still wait; one gives up, so 200 s leaves 3/4 * 1/2 and 300 s none.
    assert [tuple(r) for r in true_waits(booked(spark, rows)).collect()] == [(267, 4, 1, 200.0, 300.0)]
    gave_up = true_waits(booked(spark, [(1, 0, None, 10)])).collect()
    assert [tuple(r) for r in gave_up] == [(267, 1, 1, None, None)]
    assert true_waits(booked(spark, rows, (0.0, 0.0))).count() == 0
    assert true_waits(booked(spark, [])).count() == 0


def test_rides_keep_their_real_waits(spark):
    rows = [(9, 0, 7, 3), (4, -5, 0, None), (9, 0, 7, 3), (5, 3, 1, None), (6, 0, None, 8), (7, None, 9, None)]
    rides = booked_rides(booked(spark, rows), "2025-02-24 00:00:00", "2025-02-25 00:00:00").orderBy("ride_id").collect()
    assert [(r.ride_id, r.request_ts, r.wait_s) for r in rides] == [(0, at(-5), 5), (1, at(0), 7)]


def test_cabs_are_free_between_trips(spark):
    trips = [("a", 0, 600), ("a", 300, 500), ("a", 900, 1000), ("a", 900, 1000), ("a", 4700, 4800), ("b", 50, 40), ("b", None, 10)]
    rows = spark.createDataFrame([(m, at(p), at(d), *POINT) for m, p, d in trips], TRIPS)
    riders = booked(spark, [(1, 3500, 3700, None), (2, 3500, None, 3510), (2, 3500, None, 3510)])
    found = supply_gap(rows, riders).orderBy("hour_start").collect()
    # Free from 600 to 900; the break of 3,700 s is off duty.
    assert [(r.hour_start, r.zone, r.free_s, r.waiting_s) for r in found] == [(at(0), 267, 300, 110), (at(3600), 267, 0, 100)]
    assert found[0].missing_cars == (110 - 300) / 3600
