-- Line texts (line end removed) that occur in two or more records.
SELECT regexp_replace(line, '\r?\n$', '') AS line, count(*) AS copies, min(arrival_ts) AS first_arrival
FROM feed_records GROUP BY 1 HAVING count(*) >= 2
