-- Per UTC day and zone: in-grid pickups (once per seq) with mean and p90 of their total waits.
WITH pickups AS (
  SELECT DISTINCT seq, ts, longitude, latitude, value_s FROM ride_log
  WHERE msg_type = 'PKP' AND ts IS NOT NULL AND value_s IS NOT NULL
), z AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, CASE WHEN (longitude - (-74.05e0)) / ((-73.87e0) - (-74.05e0)) >= 0 AND (longitude - (-74.05e0)) / ((-73.87e0) - (-74.05e0)) < 1 AND (40.89e0 - latitude) / (40.89e0 - 40.68e0) >= 0 AND (40.89e0 - latitude) / (40.89e0 - 40.68e0) < 1 THEN CAST(floor((40.89e0 - latitude) / (40.89e0 - 40.68e0) * 20) * 20 + floor((longitude - (-74.05e0)) / ((-73.87e0) - (-74.05e0)) * 20) AS INTEGER) END AS zone, value_s FROM pickups)
SELECT day, zone, count(*) AS pickups, avg(value_s) AS avg_wait, quantile_cont(value_s, 0.9) AS p90_wait
FROM z WHERE zone IS NOT NULL GROUP BY 1, 2
