-- Free seconds of cabs and waiting seconds of riders per hour and zone.
WITH t AS (
  SELECT DISTINCT medallion, CAST(floor(epoch(pickup_datetime)) AS BIGINT) AS p, CAST(floor(epoch(dropoff_datetime)) AS BIGINT) AS d,
         CASE WHEN (dropoff_longitude - (-74.05e0)) / ((-73.87e0) - (-74.05e0)) >= 0 AND (dropoff_longitude - (-74.05e0)) / ((-73.87e0) - (-74.05e0)) < 1 AND (40.89e0 - dropoff_latitude) / (40.89e0 - 40.68e0) >= 0 AND (40.89e0 - dropoff_latitude) / (40.89e0 - 40.68e0) < 1 THEN CAST(floor((40.89e0 - dropoff_latitude) / (40.89e0 - 40.68e0) * 20) * 20 + floor((dropoff_longitude - (-74.05e0)) / ((-73.87e0) - (-74.05e0)) * 20) AS INTEGER) END AS zone FROM taxi_trips
), valid AS (SELECT * FROM t WHERE d > p
), starts AS (
  SELECT DISTINCT medallion, p FROM valid
), ended AS (
  SELECT s.medallion, s.p, (SELECT max(v.d) FROM valid v WHERE v.medallion = s.medallion AND v.p < s.p) AS e FROM starts s
), free AS (
  SELECT (SELECT min(v.zone) FROM valid v WHERE v.medallion = x.medallion AND v.d = x.e AND v.p < x.p) AS zone, e AS a, p AS b, 1 AS free
  FROM ended x WHERE p > e AND p - e <= 3600
), riders AS (
  SELECT DISTINCT booking_id, CASE WHEN (longitude - (-74.05e0)) / ((-73.87e0) - (-74.05e0)) >= 0 AND (longitude - (-74.05e0)) / ((-73.87e0) - (-74.05e0)) < 1 AND (40.89e0 - latitude) / (40.89e0 - 40.68e0) >= 0 AND (40.89e0 - latitude) / (40.89e0 - 40.68e0) < 1 THEN CAST(floor((40.89e0 - latitude) / (40.89e0 - 40.68e0) * 20) * 20 + floor((longitude - (-74.05e0)) / ((-73.87e0) - (-74.05e0)) * 20) AS INTEGER) END AS zone, CAST(floor(epoch(requested_at)) AS BIGINT) AS a,
         CAST(floor(epoch(coalesce(picked_up_at, cancelled_at))) AS BIGINT) AS b FROM bookings
), spans AS (
  SELECT * FROM free UNION ALL SELECT zone, a, b, 0 FROM riders WHERE b - a BETWEEN 1 AND 10800
), hours AS (
  SELECT *, unnest(generate_series(a // 3600, (b - 1) // 3600)) AS h FROM spans WHERE zone IS NOT NULL
), sums AS (
  SELECT h, zone, CAST(sum(free * (least(b, (h + 1) * 3600) - greatest(a, h * 3600))) AS BIGINT) AS free_s,
         CAST(sum((1 - free) * (least(b, (h + 1) * 3600) - greatest(a, h * 3600))) AS BIGINT) AS waiting_s FROM hours GROUP BY h, zone
)
SELECT to_timestamp(h * 3600) AS hour_start, zone, free_s, waiting_s, (waiting_s - free_s) / 3600 AS missing_cars FROM sums
