-- Rows and distinct messages per stored message type.
SELECT msg_type, count(*) AS rows, count(DISTINCT seq) AS messages FROM ride_log GROUP BY msg_type
