-- Sequence numbers landed more than once, with their number of copies.
SELECT seq, any_value(ride_id) AS ride_id, any_value(msg_type) AS msg_type, count(*) AS copies
FROM ride_log GROUP BY seq HAVING count(*) >= 2
