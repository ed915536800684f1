-- The first five valid messages in log order.
WITH m AS (SELECT DISTINCT seq, ride_id, ts, longitude, latitude, value_s, msg_type FROM ride_log WHERE msg_type IN ('REQ', 'ETA', 'PKP') AND ts IS NOT NULL AND value_s IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY ts, CASE msg_type WHEN 'REQ' THEN 0 WHEN 'ETA' THEN 1 ELSE 2 END, ride_id, seq) AS INTEGER) AS rank,
       seq, ride_id, ts, longitude, latitude, value_s, msg_type
FROM m ORDER BY ts, CASE msg_type WHEN 'REQ' THEN 0 WHEN 'ETA' THEN 1 ELSE 2 END, ride_id, seq LIMIT 5
