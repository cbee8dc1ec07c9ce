SELECT feed_id, trip_id, count(*) AS n_rows
FROM clean_stop_times
ANTI JOIN clean_trips USING (feed_id, trip_id)
WHERE trip_id IS NOT NULL
GROUP BY ALL
