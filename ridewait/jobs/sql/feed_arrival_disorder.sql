-- Per partition: records, accepted records, those behind the running maximum time, largest lag.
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
run AS (
  SELECT topic_partition, ts,
    max(ts) OVER (PARTITION BY topic_partition ORDER BY record_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM accepted
), per AS (
  SELECT topic_partition, count(*) AS accepted, count(*) FILTER (WHERE ts < prev) AS out_of_order,
         coalesce(max(CAST(epoch(prev) - epoch(ts) AS BIGINT)) FILTER (WHERE ts < prev), 0) AS max_lag_s
  FROM run GROUP BY 1
), tot AS (SELECT topic_partition, count(*) AS records FROM feed_records GROUP BY 1)
SELECT t.topic_partition, t.records, coalesce(p.accepted, 0) AS accepted,
       coalesce(p.out_of_order, 0) AS out_of_order, coalesce(p.max_lag_s, 0) AS max_lag_s
FROM tot t LEFT JOIN per p USING (topic_partition)
