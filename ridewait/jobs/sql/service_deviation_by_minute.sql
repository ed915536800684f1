-- Per-minute zone statistics of 2025-03-05 against the typical day of the whole archive.
WITH m AS (
  SELECT *, CASE WHEN (longitude - (-74.05e0)) / ((-73.87e0) - (-74.05e0)) >= 0 AND (longitude - (-74.05e0)) / ((-73.87e0) - (-74.05e0)) < 1 AND (40.89e0 - latitude) / (40.89e0 - 40.68e0) >= 0 AND (40.89e0 - latitude) / (40.89e0 - 40.68e0) < 1 THEN CAST(floor((40.89e0 - latitude) / (40.89e0 - 40.68e0) * 20) * 20 + floor((longitude - (-74.05e0)) / ((-73.87e0) - (-74.05e0)) * 20) AS INTEGER) END AS zone, CASE msg_type WHEN 'REQ' THEN 0 WHEN 'ETA' THEN 1 ELSE 2 END AS rk
  FROM (SELECT DISTINCT seq, ride_id, ts, longitude, latitude, value_s, msg_type FROM ride_log WHERE msg_type IN ('REQ', 'ETA', 'PKP') AND ts IS NOT NULL AND value_s IS NOT NULL) WHERE ts <= TIMESTAMPTZ '2025-03-05 23:59:59+00'
), s AS (
  SELECT DISTINCT ride_id, ts,
    max(CASE WHEN msg_type = 'PKP' THEN {'t': ts, 'r': rk, 's': seq} END) OVER w AS pkp,
    max(CASE WHEN msg_type <> 'PKP' THEN {'t': ts, 'r': rk, 's': seq, 'v': value_s} END) OVER w AS upd,
    max(CASE WHEN msg_type <> 'PKP' AND zone IS NOT NULL THEN {'t': ts, 'r': rk, 's': seq, 'z': zone} END) OVER w AS zon
  FROM m WINDOW w AS (PARTITION BY ride_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), minutes AS (
  SELECT TIMESTAMPTZ '2025-03-05 00:00:00+00' + to_minutes(i) AS minute_start FROM range(1440) r(i)
), slots AS (
  SELECT r.ride_id, mi.minute_start FROM (SELECT DISTINCT ride_id FROM s) r, minutes mi
), asof_state AS (
  SELECT g.minute_start, s.ride_id, s.pkp, s.upd, s.zon
  FROM slots g ASOF JOIN s ON g.ride_id = s.ride_id AND g.minute_start + INTERVAL 59 SECOND >= s.ts
), st AS (
  SELECT minute_start, ride_id, upd.v AS eta_s,
    CASE WHEN zon IS NOT NULL AND (pkp IS NULL OR {'t': zon.t, 'r': zon.r, 's': zon.s} > pkp) THEN zon.z END AS zone
  FROM asof_state WHERE upd IS NOT NULL AND (pkp IS NULL OR {'t': upd.t, 'r': upd.r, 's': upd.s} > pkp)
), cur AS (
  SELECT minute_start, zone, count(*) AS n, avg(eta_s) AS avg_eta, quantile_cont(eta_s, 0.9) AS p90_eta
  FROM st WHERE zone IS NOT NULL GROUP BY 1, 2
),
pickups AS (
  SELECT DISTINCT seq, ts, longitude, latitude, value_s FROM ride_log
  WHERE msg_type = 'PKP' AND ts IS NOT NULL AND value_s IS NOT NULL
), bucketed AS (
  SELECT CAST(((CAST(floor(epoch(ts)) AS BIGINT) % 86400 + 86400) % 86400) // 60 AS INTEGER) AS b, CASE WHEN (longitude - (-74.05e0)) / ((-73.87e0) - (-74.05e0)) >= 0 AND (longitude - (-74.05e0)) / ((-73.87e0) - (-74.05e0)) < 1 AND (40.89e0 - latitude) / (40.89e0 - 40.68e0) >= 0 AND (40.89e0 - latitude) / (40.89e0 - 40.68e0) < 1 THEN CAST(floor((40.89e0 - latitude) / (40.89e0 - 40.68e0) * 20) * 20 + floor((longitude - (-74.05e0)) / ((-73.87e0) - (-74.05e0)) * 20) AS INTEGER) END AS zone, CAST(floor(value_s / 60) AS BIGINT) AS k FROM pickups
), samples AS (
  SELECT b, zone, unnest(generate_series(1, k)) AS d FROM bucketed WHERE zone IS NOT NULL AND k >= 1
), typ AS (
  SELECT CAST(((b - d) % 1440 + 1440) % 1440 AS INTEGER) AS time_bucket, zone,
         count(*) AS n, avg(d * 60.0) AS avg_eta, quantile_cont(d * 60.0, 0.9) AS p90_eta
  FROM samples GROUP BY 1, 2
)
SELECT c.minute_start, c.zone, c.n AS cur_n, c.avg_eta AS cur_avg, c.p90_eta AS cur_p90,
       t.n AS typ_n, t.avg_eta AS typ_avg, t.p90_eta AS typ_p90, c.avg_eta - t.avg_eta AS avg_diff,
       CASE WHEN t.n IS NULL THEN 'no_baseline' WHEN c.avg_eta < t.avg_eta THEN 'better'
            WHEN c.avg_eta > t.avg_eta THEN 'worse' ELSE 'same' END AS label
FROM cur c LEFT JOIN typ t
  ON t.zone = c.zone AND t.time_bucket = CAST((CAST(floor(epoch(c.minute_start)) AS BIGINT) % 86400) // 60 AS INTEGER)
