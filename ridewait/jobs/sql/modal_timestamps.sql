-- Seconds carrying the most valid messages, all ties.
WITH m AS (SELECT DISTINCT seq, ride_id, ts, longitude, latitude, value_s, msg_type FROM ride_log WHERE msg_type IN ('REQ', 'ETA', 'PKP') AND ts IS NOT NULL AND value_s IS NOT NULL), c AS (SELECT ts, count(*) AS n FROM m GROUP BY ts)
SELECT ts, n FROM c WHERE n = (SELECT max(n) FROM c)
