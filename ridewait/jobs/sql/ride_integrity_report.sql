-- Per-ride lifecycle audit.
WITH m AS (SELECT DISTINCT seq, ride_id, ts, longitude, latitude, value_s, msg_type FROM ride_log WHERE msg_type IN ('REQ', 'ETA', 'PKP') AND ts IS NOT NULL AND value_s IS NOT NULL),
r AS (
  SELECT ride_id,
    count(*) FILTER (WHERE msg_type = 'REQ') AS n_req,
    count(*) FILTER (WHERE msg_type = 'ETA') AS n_eta,
    count(*) FILTER (WHERE msg_type = 'PKP') AS n_pkp,
    min(ts) AS first_ts, max(ts) AS last_ts,
    min(ts) FILTER (WHERE msg_type = 'REQ') AS req_ts,
    arg_min(value_s, (ts, seq)) FILTER (WHERE msg_type = 'PKP') AS pkp_wait,
    min(ts) FILTER (WHERE msg_type = 'PKP') AS pkp_ts
  FROM m GROUP BY ride_id
)
SELECT ride_id, n_req, n_eta, n_pkp, first_ts, last_ts, pkp_wait,
       CAST(epoch(pkp_ts) - epoch(req_ts) AS BIGINT) AS observed_wait,
       n_req = 1 AND n_pkp = 1 AND CAST(epoch(pkp_ts) - epoch(req_ts) AS BIGINT) = pkp_wait AS complete
FROM r
