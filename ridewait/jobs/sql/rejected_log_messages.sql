-- Invalid archive rows once per sequence number with the first failed check.
SELECT DISTINCT seq, ride_id, msg_type,
  CASE WHEN msg_type IS NULL OR msg_type NOT IN ('REQ', 'ETA', 'PKP') THEN 'bad_type'
       WHEN ts IS NULL THEN 'null_time' ELSE 'null_value' END AS reason
FROM ride_log
WHERE NOT coalesce(msg_type IN ('REQ', 'ETA', 'PKP') AND ts IS NOT NULL AND value_s IS NOT NULL, false)
