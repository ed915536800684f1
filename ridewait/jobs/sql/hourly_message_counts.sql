-- Valid messages per calendar hour (UTC) and type.
WITH m AS (SELECT DISTINCT seq, ride_id, ts, longitude, latitude, value_s, msg_type FROM ride_log WHERE msg_type IN ('REQ', 'ETA', 'PKP') AND ts IS NOT NULL AND value_s IS NOT NULL)
SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, msg_type, count(*) AS messages
FROM m GROUP BY 1, 2
