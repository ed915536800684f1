-- Topic records of the archive: key = ride id, line = the seven fields, nulls empty.
WITH m AS (
  SELECT DISTINCT seq, ride_id, ts, longitude, latitude, value_s, msg_type FROM ride_log
  WHERE msg_type IN ('REQ', 'ETA', 'PKP') AND ts IS NOT NULL
)
SELECT CAST(ride_id AS VARCHAR) AS record_key,
  concat_ws(',', coalesce(CAST(seq AS VARCHAR), ''), coalesce(CAST(ride_id AS VARCHAR), ''),
    strftime(timezone('UTC', ts), '%Y-%m-%d %H:%M:%S'),
    coalesce(CASE WHEN isnan(longitude) THEN 'NaN' ELSE CAST(longitude AS VARCHAR) END, ''),
    coalesce(CASE WHEN isnan(latitude) THEN 'NaN' ELSE CAST(latitude AS VARCHAR) END, ''),
    coalesce(CASE WHEN isnan(value_s) THEN 'NaN' ELSE CAST(value_s AS VARCHAR) END, ''),
    msg_type) AS line
FROM m
