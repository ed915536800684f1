-- Riders waiting per zone at each minute start of 2025-03-03 .. 2025-03-09.
WITH m AS (SELECT *, CASE WHEN (longitude - (-74.05e0)) / ((-73.87e0) - (-74.05e0)) >= 0 AND (longitude - (-74.05e0)) / ((-73.87e0) - (-74.05e0)) < 1 AND (40.89e0 - latitude) / (40.89e0 - 40.68e0) >= 0 AND (40.89e0 - latitude) / (40.89e0 - 40.68e0) < 1 THEN CAST(floor((40.89e0 - latitude) / (40.89e0 - 40.68e0) * 20) * 20 + floor((longitude - (-74.05e0)) / ((-73.87e0) - (-74.05e0)) * 20) AS INTEGER) END AS zone FROM (SELECT DISTINCT seq, ride_id, ts, longitude, latitude, value_s, msg_type FROM ride_log WHERE msg_type IN ('REQ', 'ETA', 'PKP') AND ts IS NOT NULL AND value_s IS NOT NULL)),
r AS (
  SELECT ride_id, min(ts) FILTER (WHERE msg_type = 'REQ') AS r,
         arg_min(zone, (ts, seq)) FILTER (WHERE msg_type = 'REQ') AS zone,
         min(ts) FILTER (WHERE msg_type = 'PKP') AS p
  FROM m GROUP BY ride_id
), minutes AS (
  SELECT TIMESTAMPTZ '2025-03-03 00:00:00+00' + to_minutes(i) AS minute_start FROM range(10080) x(i)
)
SELECT mi.minute_start, r.zone, count(*) AS waiting
FROM r JOIN minutes mi ON mi.minute_start >= r.r AND mi.minute_start < r.p
WHERE r.zone IS NOT NULL AND r.p >= r.r
GROUP BY 1, 2
