-- Trips picked up strictly inside 2025-02-24 (UTC), renamed for the log builder.
SELECT medallion, pickup_datetime AS pickup_ts, pickup_longitude AS longitude, pickup_latitude AS latitude
FROM taxi_trips
WHERE pickup_datetime > TIMESTAMPTZ '2025-02-24 00:00:00+00' AND pickup_datetime < TIMESTAMPTZ '2025-02-25 00:00:00+00'
