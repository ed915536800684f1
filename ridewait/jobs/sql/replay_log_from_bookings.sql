-- The message log of 2025-02-24 from real request times of booked rides.
WITH b AS (
  SELECT DISTINCT booking_id, date_trunc('second', requested_at) AS request_ts,
         date_trunc('second', picked_up_at) AS pickup_ts, longitude, latitude FROM bookings
), kept AS (
  SELECT *, CAST(epoch(pickup_ts) - epoch(request_ts) AS INTEGER) AS wait_s FROM b
  WHERE pickup_ts > TIMESTAMPTZ '2025-02-24 00:00:00+00' AND pickup_ts < TIMESTAMPTZ '2025-02-25 00:00:00+00'
    AND epoch(pickup_ts) - epoch(request_ts) BETWEEN 0 AND 10800
), rides AS (
  SELECT *, row_number() OVER (ORDER BY request_ts, pickup_ts, booking_id) - 1 AS ride_id FROM kept
), events AS (
  SELECT ride_id, request_ts AS ts, longitude, latitude, CAST(wait_s AS DOUBLE) AS value_s, 'REQ' AS msg_type, 0 AS rk FROM rides
  UNION ALL
  SELECT ride_id, pickup_ts, longitude, latitude, CAST(wait_s AS DOUBLE), 'PKP', 2 FROM rides
  UNION ALL
  SELECT ride_id, request_ts + to_seconds(i), longitude, latitude, CAST(wait_s - i AS DOUBLE), 'ETA', 1
  FROM (SELECT *, unnest(generate_series(2, wait_s - 1, 2)) AS i FROM rides WHERE wait_s > 2)
)
SELECT row_number() OVER (ORDER BY ts, rk, ride_id) - 1 AS seq, ride_id, ts, longitude, latitude, value_s, msg_type
FROM events
