-- Requests and updates that landed after an earlier-or-equal-time pickup of their ride.
WITH m AS (SELECT DISTINCT seq, ride_id, ts, longitude, latitude, value_s, msg_type FROM ride_log WHERE msg_type IN ('REQ', 'ETA', 'PKP') AND ts IS NOT NULL AND value_s IS NOT NULL),
pairs AS (
  SELECT u.seq, u.ride_id, u.ts, u.msg_type, p.seq AS p_seq, p.ts AS p_ts
  FROM m u JOIN m p ON u.ride_id = p.ride_id
  WHERE u.msg_type IN ('REQ', 'ETA') AND p.msg_type = 'PKP' AND p.seq < u.seq AND p.ts >= u.ts
)
SELECT seq, ride_id, ts, msg_type, min(p_seq) AS pkp_seq,
       CAST(epoch(arg_min(p_ts, p_seq)) - epoch(ts) AS BIGINT) AS lag_s
FROM pairs GROUP BY seq, ride_id, ts, msg_type
