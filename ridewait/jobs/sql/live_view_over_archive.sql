-- Live statistics after the whole archive, event order.
WITH m AS (
  SELECT *, CASE WHEN (longitude - (-74.05e0)) / ((-73.87e0) - (-74.05e0)) >= 0 AND (longitude - (-74.05e0)) / ((-73.87e0) - (-74.05e0)) < 1 AND (40.89e0 - latitude) / (40.89e0 - 40.68e0) >= 0 AND (40.89e0 - latitude) / (40.89e0 - 40.68e0) < 1 THEN CAST(floor((40.89e0 - latitude) / (40.89e0 - 40.68e0) * 20) * 20 + floor((longitude - (-74.05e0)) / ((-73.87e0) - (-74.05e0)) * 20) AS INTEGER) END AS zone, CASE msg_type WHEN 'REQ' THEN 0 WHEN 'ETA' THEN 1 ELSE 2 END AS rk
  FROM ride_log WHERE msg_type IN ('REQ', 'ETA', 'PKP') AND ts IS NOT NULL AND value_s IS NOT NULL
), last_pkp AS (SELECT ride_id, max((ts, rk, seq)) AS o FROM m WHERE msg_type = 'PKP' GROUP BY ride_id
), upd AS (
  SELECT m.* FROM m LEFT JOIN last_pkp p ON m.ride_id = p.ride_id
  WHERE m.msg_type <> 'PKP' AND (p.o IS NULL OR (m.ts, m.rk, m.seq) > p.o)
), st AS (
  SELECT ride_id, arg_max(zone, (ts, rk, seq)) FILTER (WHERE zone IS NOT NULL) AS zone,
         arg_max(value_s, (ts, rk, seq)) AS eta_s FROM upd GROUP BY ride_id
)
SELECT zone, count(*) AS n, avg(eta_s) AS avg_eta, quantile_cont(eta_s, 0.9) AS p90_eta FROM st WHERE zone IS NOT NULL GROUP BY zone
