-- The 20 typical-day cells with the most samples.
WITH pickups AS (
  SELECT DISTINCT seq, ts, longitude, latitude, value_s FROM ride_log
  WHERE msg_type = 'PKP' AND ts IS NOT NULL AND value_s IS NOT NULL
), bucketed AS (
  SELECT CAST(((CAST(floor(epoch(ts)) AS BIGINT) % 86400 + 86400) % 86400) // 60 AS INTEGER) AS b, CASE WHEN (longitude - (-74.05e0)) / ((-73.87e0) - (-74.05e0)) >= 0 AND (longitude - (-74.05e0)) / ((-73.87e0) - (-74.05e0)) < 1 AND (40.89e0 - latitude) / (40.89e0 - 40.68e0) >= 0 AND (40.89e0 - latitude) / (40.89e0 - 40.68e0) < 1 THEN CAST(floor((40.89e0 - latitude) / (40.89e0 - 40.68e0) * 20) * 20 + floor((longitude - (-74.05e0)) / ((-73.87e0) - (-74.05e0)) * 20) AS INTEGER) END AS zone, CAST(floor(value_s / 60) AS BIGINT) AS k FROM pickups
), samples AS (
  SELECT b, zone, unnest(generate_series(1, k)) AS d FROM bucketed WHERE zone IS NOT NULL AND k >= 1
), cells AS (
  SELECT CAST(((b - d) % 1440 + 1440) % 1440 AS INTEGER) AS time_bucket, zone,
         count(*) AS n, avg(d * 60.0) AS avg_eta, quantile_cont(d * 60.0, 0.9) AS p90_eta
  FROM samples GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, time_bucket, zone) AS INTEGER) AS rank, *
FROM cells ORDER BY n DESC, time_bucket, zone LIMIT 20
