-- Valid pickups, one per sequence number.
SELECT DISTINCT seq, ride_id, ts, longitude, latitude, value_s, msg_type FROM ride_log
WHERE msg_type = 'PKP' AND ts IS NOT NULL AND value_s IS NOT NULL
