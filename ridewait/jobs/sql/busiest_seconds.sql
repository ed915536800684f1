-- The 50 seconds with the most valid messages.
WITH m AS (SELECT DISTINCT seq, ride_id, ts, longitude, latitude, value_s, msg_type FROM ride_log WHERE msg_type IN ('REQ', 'ETA', 'PKP') AND ts IS NOT NULL AND value_s IS NOT NULL), c AS (SELECT ts, count(*) AS n FROM m GROUP BY ts)
SELECT CAST(row_number() OVER (ORDER BY n DESC, ts) AS INTEGER) AS rank, ts, n
FROM c ORDER BY n DESC, ts LIMIT 50
