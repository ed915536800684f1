-- Valid messages once per sequence number, with zone and minute of day.
WITH m AS (SELECT DISTINCT seq, ride_id, ts, longitude, latitude, value_s, msg_type FROM ride_log WHERE msg_type IN ('REQ', 'ETA', 'PKP') AND ts IS NOT NULL AND value_s IS NOT NULL)
SELECT *, CASE WHEN (longitude - (-74.05e0)) / ((-73.87e0) - (-74.05e0)) >= 0 AND (longitude - (-74.05e0)) / ((-73.87e0) - (-74.05e0)) < 1 AND (40.89e0 - latitude) / (40.89e0 - 40.68e0) >= 0 AND (40.89e0 - latitude) / (40.89e0 - 40.68e0) < 1 THEN CAST(floor((40.89e0 - latitude) / (40.89e0 - 40.68e0) * 20) * 20 + floor((longitude - (-74.05e0)) / ((-73.87e0) - (-74.05e0)) * 20) AS INTEGER) END AS zone, CAST(((CAST(floor(epoch(ts)) AS BIGINT) % 86400 + 86400) % 86400) // 60 AS INTEGER) AS time_bucket FROM m
