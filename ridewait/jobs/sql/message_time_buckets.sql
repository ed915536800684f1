-- Minute and second of day of every distinct message time.
SELECT ts, CAST(((CAST(floor(epoch(ts)) AS BIGINT) % 86400 + 86400) % 86400) // 60 AS INTEGER) AS time_bucket, CAST(((CAST(floor(epoch(ts)) AS BIGINT) % 86400 + 86400) % 86400) AS INTEGER) AS second_bucket
FROM (SELECT DISTINCT ts FROM ride_log WHERE ts IS NOT NULL)
