SELECT feed_id, stop_id, secs // 3600 AS service_hour, count(*) AS n_calls
FROM (
    SELECT DISTINCT feed_id, trip_id, stop_sequence, stop_id, departure_time FROM clean_stop_times
)
JOIN clocks ON clock = departure_time
WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL AND stop_id IS NOT NULL
GROUP BY ALL
