-- Reproducible exponential wait (mean 300 s) of every trip with a pickup time.
SELECT medallion, pickup_datetime AS pickup_ts, CAST(floor(-300.0 * ln(1 - CAST(('0x' || substr(md5(medallion || ',' || strftime(timezone('UTC', pickup_datetime), '%Y-%m-%d %H:%M:%S')), 1, 8)) AS BIGINT) / 4294967296.0)) AS INTEGER) AS wait_s
FROM taxi_trips WHERE pickup_datetime IS NOT NULL
