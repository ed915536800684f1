-- One remaining-wait sample per pickup and whole minute waited before it.
WITH pickups AS (
  SELECT DISTINCT seq, ts, longitude, latitude, value_s FROM ride_log
  WHERE msg_type = 'PKP' AND ts IS NOT NULL AND value_s IS NOT NULL
), b AS (
  SELECT seq, CAST(((CAST(floor(epoch(ts)) AS BIGINT) % 86400 + 86400) % 86400) // 60 AS INTEGER) AS b, CASE WHEN (longitude - (-74.05e0)) / ((-73.87e0) - (-74.05e0)) >= 0 AND (longitude - (-74.05e0)) / ((-73.87e0) - (-74.05e0)) < 1 AND (40.89e0 - latitude) / (40.89e0 - 40.68e0) >= 0 AND (40.89e0 - latitude) / (40.89e0 - 40.68e0) < 1 THEN CAST(floor((40.89e0 - latitude) / (40.89e0 - 40.68e0) * 20) * 20 + floor((longitude - (-74.05e0)) / ((-73.87e0) - (-74.05e0)) * 20) AS INTEGER) END AS zone, CAST(floor(value_s / 60) AS BIGINT) AS k FROM pickups
), s AS (
  SELECT seq, b, zone, unnest(generate_series(1, k)) AS d FROM b WHERE zone IS NOT NULL AND k >= 1
)
SELECT seq, CAST(d AS INTEGER) AS d, CAST(((b - d) % 1440 + 1440) % 1440 AS INTEGER) AS time_bucket, zone,
       CAST(d * 60 AS DOUBLE) AS eta_s
FROM s
