-- ETA countdown every two seconds strictly between request and pickup.
WITH day AS (
  SELECT medallion, hack_license, pickup_datetime AS pickup_ts, pickup_longitude AS longitude,
         pickup_latitude AS latitude, CAST(floor(-300.0 * ln(1 - CAST(('0x' || substr(md5(medallion || ',' || strftime(timezone('UTC', pickup_datetime), '%Y-%m-%d %H:%M:%S')), 1, 8)) AS BIGINT) / 4294967296.0)) AS INTEGER) AS wait_s
  FROM taxi_trips
  WHERE pickup_datetime > TIMESTAMPTZ '2025-02-24 00:00:00+00' AND pickup_datetime < TIMESTAMPTZ '2025-02-25 00:00:00+00'
), rides AS (
  SELECT row_number() OVER (ORDER BY pickup_ts - to_seconds(wait_s) NULLS FIRST, pickup_ts NULLS FIRST,
           medallion NULLS FIRST, hack_license NULLS FIRST, longitude NULLS FIRST, latitude NULLS FIRST) - 1 AS ride_id,
         pickup_ts - to_seconds(wait_s) AS request_ts, pickup_ts, longitude, latitude, wait_s
  FROM day
)
SELECT ride_id, request_ts + to_seconds(i) AS ts, longitude, latitude, CAST(wait_s - i AS INTEGER) AS eta_s
FROM (SELECT *, unnest(generate_series(2, wait_s - 1, 2)) AS i FROM rides WHERE wait_s > 2)
