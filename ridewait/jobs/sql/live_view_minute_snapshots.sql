-- Live statistics after each arrival-minute batch of the topic, with the clock so far.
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
), accepted AS (SELECT * FROM lines WHERE reason IS NULL),
batches AS (SELECT DISTINCT date_trunc('minute', timezone('UTC', arrival_ts)) AS bm FROM feed_records),
m AS (
  SELECT *, CASE WHEN (longitude - (-74.05e0)) / ((-73.87e0) - (-74.05e0)) >= 0 AND (longitude - (-74.05e0)) / ((-73.87e0) - (-74.05e0)) < 1 AND (40.89e0 - latitude) / (40.89e0 - 40.68e0) >= 0 AND (40.89e0 - latitude) / (40.89e0 - 40.68e0) < 1 THEN CAST(floor((40.89e0 - latitude) / (40.89e0 - 40.68e0) * 20) * 20 + floor((longitude - (-74.05e0)) / ((-73.87e0) - (-74.05e0)) * 20) AS INTEGER) END AS zone, CASE msg_type WHEN 'REQ' THEN 0 WHEN 'ETA' THEN 1 ELSE 2 END AS rk,
         coalesce(seq, -9223372036854775807 - 1) AS sq, date_trunc('minute', timezone('UTC', arrival_ts)) AS am
  FROM accepted
), s AS (
  SELECT DISTINCT ride_id, am,
    max(CASE WHEN msg_type = 'PKP' THEN {'t': ts, 'r': rk, 's': sq} END) OVER w AS pkp,
    max(CASE WHEN msg_type <> 'PKP' THEN {'t': ts, 'r': rk, 's': sq, 'v': value_s} END) OVER w AS upd,
    max(CASE WHEN msg_type <> 'PKP' AND zone IS NOT NULL THEN {'t': ts, 'r': rk, 's': sq, 'z': zone} END) OVER w AS zon
  FROM m WINDOW w AS (PARTITION BY ride_id ORDER BY am RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), slots AS (SELECT r.ride_id, b.bm FROM (SELECT DISTINCT ride_id FROM s) r, batches b
), asof_state AS (SELECT g.bm, s.pkp, s.upd, s.zon FROM slots g ASOF JOIN s ON g.ride_id = s.ride_id AND g.bm >= s.am
), st AS (
  SELECT bm, upd.v AS eta_s,
    CASE WHEN zon IS NOT NULL AND (pkp IS NULL OR {'t': zon.t, 'r': zon.r, 's': zon.s} > pkp) THEN zon.z END AS zone
  FROM asof_state WHERE upd IS NOT NULL AND (pkp IS NULL OR {'t': upd.t, 'r': upd.r, 's': upd.s} > pkp)
), clk AS (
  SELECT b.bm, CAST(((CAST(floor(epoch(max(a.ts))) AS BIGINT) % 86400 + 86400) % 86400) // 60 AS INTEGER) AS clock_bucket
  FROM batches b JOIN m a ON a.am <= b.bm GROUP BY b.bm
)
SELECT timezone('UTC', st.bm) AS batch_minute, zone, count(*) AS n, avg(eta_s) AS avg_eta,
       quantile_cont(eta_s, 0.9) AS p90_eta, any_value(clk.clock_bucket) AS clock_bucket
FROM st JOIN clk ON st.bm = clk.bm WHERE zone IS NOT NULL GROUP BY st.bm, zone
