-- Zone statistics of rides outstanding in the replay log at 2025-02-24 12:00:00 (fold by seq).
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
), events AS (
  SELECT ride_id, request_ts AS ts, longitude, latitude, CAST(wait_s AS DOUBLE) AS value_s, 'REQ' AS msg_type, 0 AS rk FROM rides
  UNION ALL
  SELECT ride_id, pickup_ts, longitude, latitude, CAST(wait_s AS DOUBLE), 'PKP', 2 FROM rides
  UNION ALL
  SELECT ride_id, request_ts + to_seconds(i), longitude, latitude, CAST(wait_s - i AS DOUBLE), 'ETA', 1
  FROM (SELECT *, unnest(generate_series(2, wait_s - 1, 2)) AS i FROM rides WHERE wait_s > 2)
), log AS (
  SELECT row_number() OVER (ORDER BY ts, rk, ride_id) - 1 AS seq, ride_id, ts, longitude, latitude, value_s, msg_type
  FROM events
),
m AS (SELECT *, CASE WHEN (longitude - (-74.05e0)) / ((-73.87e0) - (-74.05e0)) >= 0 AND (longitude - (-74.05e0)) / ((-73.87e0) - (-74.05e0)) < 1 AND (40.89e0 - latitude) / (40.89e0 - 40.68e0) >= 0 AND (40.89e0 - latitude) / (40.89e0 - 40.68e0) < 1 THEN CAST(floor((40.89e0 - latitude) / (40.89e0 - 40.68e0) * 20) * 20 + floor((longitude - (-74.05e0)) / ((-73.87e0) - (-74.05e0)) * 20) AS INTEGER) END AS zone FROM log WHERE ts <= TIMESTAMPTZ '2025-02-24 12:00:00+00'),
last_pkp AS (SELECT ride_id, max(seq) AS p FROM m WHERE msg_type = 'PKP' GROUP BY ride_id),
st AS (
  SELECT m.ride_id, arg_max(m.value_s, m.seq) AS eta_s, arg_max(m.zone, m.seq) AS zone
  FROM m LEFT JOIN last_pkp l ON m.ride_id = l.ride_id
  WHERE m.msg_type <> 'PKP' AND (l.p IS NULL OR m.seq > l.p) GROUP BY m.ride_id
)
SELECT zone, count(*) AS n, avg(eta_s) AS avg_eta, quantile_cont(eta_s, 0.9) AS p90_eta
FROM st WHERE zone IS NOT NULL GROUP BY zone
