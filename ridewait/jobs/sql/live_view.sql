-- Live statistics after the whole topic, rides folded in event order (time, type, seq).
WITH raw AS (
  SELECT topic_partition, record_offset, arrival_ts, line, regexp_replace(line, '\r?\n$', '') AS t FROM feed_records
), split AS (SELECT *, string_split(t, ',') AS f FROM raw
), typed AS (
  SELECT *, coalesce(f[2] = 'ride_id', false) AS is_header,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS seq,
    CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS ride_id,
    timezone('UTC', try_strptime(f[3], '%Y-%m-%d %H:%M:%S')) AS ts,
    TRY_CAST(f[4] AS DOUBLE) AS longitude, TRY_CAST(f[5] AS DOUBLE) AS latitude,
    TRY_CAST(f[6] AS DOUBLE) AS value_s, f[7] AS msg_type
  FROM split
), lines AS (
  SELECT *, CASE WHEN len(f) < 7 THEN 'too_few_fields' WHEN ride_id IS NULL THEN 'bad_ride_id'
    WHEN ts IS NULL THEN 'bad_time' WHEN longitude IS NULL OR latitude IS NULL OR value_s IS NULL THEN 'bad_number'
    WHEN msg_type NOT IN ('REQ', 'ETA', 'PKP') THEN 'bad_type' END AS reason
  FROM typed WHERE NOT is_header
), accepted AS (SELECT * FROM lines WHERE reason IS NULL), m AS (
  SELECT *, CASE WHEN (longitude - (-74.05e0)) / ((-73.87e0) - (-74.05e0)) >= 0 AND (longitude - (-74.05e0)) / ((-73.87e0) - (-74.05e0)) < 1 AND (40.89e0 - latitude) / (40.89e0 - 40.68e0) >= 0 AND (40.89e0 - latitude) / (40.89e0 - 40.68e0) < 1 THEN CAST(floor((40.89e0 - latitude) / (40.89e0 - 40.68e0) * 20) * 20 + floor((longitude - (-74.05e0)) / ((-73.87e0) - (-74.05e0)) * 20) AS INTEGER) END AS zone, CASE msg_type WHEN 'REQ' THEN 0 WHEN 'ETA' THEN 1 ELSE 2 END AS rk,
         coalesce(seq, -9223372036854775807 - 1) AS sq FROM accepted
), last_pkp AS (SELECT ride_id, max((m.ts, m.rk, m.sq)) AS o FROM m WHERE msg_type = 'PKP' GROUP BY ride_id
), upd AS (
  SELECT m.* FROM m LEFT JOIN last_pkp p ON m.ride_id = p.ride_id
  WHERE m.msg_type <> 'PKP' AND (p.o IS NULL OR (m.ts, m.rk, m.sq) > p.o)
), st AS (
  SELECT ride_id, arg_max(zone, (m.ts, m.rk, m.sq)) FILTER (WHERE zone IS NOT NULL) AS zone, arg_max(value_s, (m.ts, m.rk, m.sq)) AS eta_s
  FROM upd m GROUP BY ride_id
)
SELECT zone, count(*) AS n, avg(eta_s) AS avg_eta, quantile_cont(eta_s, 0.9) AS p90_eta FROM st WHERE zone IS NOT NULL GROUP BY zone
