-- Typical day per ISO weekday: each back-filled sample is placed at the UTC minute it stands for.
WITH pickups AS (
  SELECT DISTINCT seq, ts, longitude, latitude, value_s FROM ride_log
  WHERE msg_type = 'PKP' AND ts IS NOT NULL AND value_s IS NOT NULL
), bucketed AS (
  SELECT date_trunc('minute', timezone('UTC', ts)) AS minute_start, CASE WHEN (longitude - (-74.05e0)) / ((-73.87e0) - (-74.05e0)) >= 0 AND (longitude - (-74.05e0)) / ((-73.87e0) - (-74.05e0)) < 1 AND (40.89e0 - latitude) / (40.89e0 - 40.68e0) >= 0 AND (40.89e0 - latitude) / (40.89e0 - 40.68e0) < 1 THEN CAST(floor((40.89e0 - latitude) / (40.89e0 - 40.68e0) * 20) * 20 + floor((longitude - (-74.05e0)) / ((-73.87e0) - (-74.05e0)) * 20) AS INTEGER) END AS zone,
         CAST(floor(value_s / 60) AS BIGINT) AS k
  FROM pickups
), samples AS (
  SELECT minute_start, zone, unnest(generate_series(1, k)) AS d FROM bucketed WHERE zone IS NOT NULL AND k >= 1
), placed AS (
  SELECT minute_start - to_minutes(d) AS t, zone, d * 60.0 AS eta_s FROM samples
)
SELECT CAST(isodow(t) AS INTEGER) AS weekday, CAST(hour(t) * 60 + minute(t) AS INTEGER) AS time_bucket, zone,
       count(*) AS n, avg(eta_s) AS avg_eta, quantile_cont(eta_s, 0.9) AS p90_eta
FROM placed GROUP BY 1, 2, 3
