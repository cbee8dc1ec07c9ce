SELECT feed_id, stop_id, count(*) AS scheduled_stops
FROM clean_stop_times
WHERE stop_id IS NOT NULL
GROUP BY ALL
