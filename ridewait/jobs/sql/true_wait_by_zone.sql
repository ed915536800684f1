-- Kaplan-Meier median and 90th percentile of riders' waits per zone.
WITH b AS (
  SELECT DISTINCT booking_id, CASE WHEN (longitude - (-74.05e0)) / ((-73.87e0) - (-74.05e0)) >= 0 AND (longitude - (-74.05e0)) / ((-73.87e0) - (-74.05e0)) < 1 AND (40.89e0 - latitude) / (40.89e0 - 40.68e0) >= 0 AND (40.89e0 - latitude) / (40.89e0 - 40.68e0) < 1 THEN CAST(floor((40.89e0 - latitude) / (40.89e0 - 40.68e0) * 20) * 20 + floor((longitude - (-74.05e0)) / ((-73.87e0) - (-74.05e0)) * 20) AS INTEGER) END AS zone, picked_up_at IS NOT NULL AS picked_up,
         epoch_us(coalesce(picked_up_at, cancelled_at)) - epoch_us(requested_at) AS w FROM bookings
), kept AS (SELECT * FROM b WHERE zone IS NOT NULL AND w BETWEEN 0 AND 10800000000
), steps AS (
  SELECT zone, w, count(*) FILTER (WHERE picked_up) AS d,
         sum(count(*)) OVER (PARTITION BY zone ORDER BY w DESC) AS waiting FROM kept GROUP BY zone, w
), curve AS (
  SELECT zone, w, product(1 - d / waiting) OVER (PARTITION BY zone ORDER BY w) AS s FROM steps WHERE d > 0
), limits AS (
  SELECT zone, min(w) FILTER (WHERE s < 0.5 + 1e-9) / 1e6 AS median_wait_s,
         min(w) FILTER (WHERE s < 0.1 + 1e-9) / 1e6 AS p90_wait_s FROM curve GROUP BY zone
), counts AS (
  SELECT zone, count(*) AS bookings, count(*) FILTER (WHERE NOT picked_up) AS given_up FROM kept GROUP BY zone
)
SELECT zone, bookings, given_up, median_wait_s, p90_wait_s FROM counts LEFT JOIN limits USING (zone)
