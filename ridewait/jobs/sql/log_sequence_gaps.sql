-- Maximal runs of missing sequence numbers.
WITH s AS (SELECT DISTINCT seq FROM ride_log WHERE seq IS NOT NULL),
n AS (SELECT seq, lead(seq) OVER (ORDER BY seq) AS nxt FROM s)
SELECT seq + 1 AS gap_start, nxt - 1 AS gap_end, nxt - seq - 1 AS missing FROM n WHERE nxt > seq + 1
