-- Landed messages with 2025-03-10 07:00:00 <= ts < 09:00:00 (UTC).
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
once AS (SELECT DISTINCT t, seq, ride_id, ts, longitude, latitude, value_s, msg_type FROM accepted)
SELECT seq, ride_id, ts, longitude, latitude, value_s, msg_type,
       CAST(year(timezone('UTC', ts)) AS INTEGER) AS year, CAST(month(timezone('UTC', ts)) AS INTEGER) AS month,
       CAST(day(timezone('UTC', ts)) AS INTEGER) AS day, CAST(hour(timezone('UTC', ts)) AS INTEGER) AS hour
FROM once
WHERE ts >= TIMESTAMPTZ '2025-03-10 07:00:00+00' AND ts < TIMESTAMPTZ '2025-03-10 09:00:00+00'
