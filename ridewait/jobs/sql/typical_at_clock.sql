-- Typical-day cells at the live clock's minute.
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
), accepted AS (SELECT * FROM lines WHERE reason IS NULL), clock AS (SELECT max(ts) AS max_ts, CAST(((CAST(floor(epoch(max(ts))) AS BIGINT) % 86400 + 86400) % 86400) // 60 AS INTEGER) AS time_bucket FROM accepted), pickups AS (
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
SELECT t.* FROM typ t JOIN clock k ON t.time_bucket = k.time_bucket
