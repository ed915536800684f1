-- Rides with more than 900 valid messages.
WITH m AS (SELECT DISTINCT seq, ride_id, ts, longitude, latitude, value_s, msg_type FROM ride_log WHERE msg_type IN ('REQ', 'ETA', 'PKP') AND ts IS NOT NULL AND value_s IS NOT NULL)
SELECT ride_id, count(*) AS n_messages, count(*) FILTER (WHERE msg_type = 'ETA') AS n_eta,
       min(ts) AS first_ts, max(ts) AS last_ts, bool_or(msg_type = 'PKP') AS has_pkp
FROM m GROUP BY ride_id HAVING count(*) > 900
