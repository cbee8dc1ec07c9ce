SELECT feed_id, stop_id, * EXCLUDE (feed_id, stop_id)
FROM clean_stop_times
JOIN (SELECT feed_id, stop_id, min(stop_name) AS stop_name FROM clean_stops GROUP BY ALL)
    USING (feed_id, stop_id)
