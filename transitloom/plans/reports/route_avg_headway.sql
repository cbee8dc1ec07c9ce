SELECT feed_id, route_id, route_long_name, round(avg(headway_secs) / 6) / 10 AS avg_headway_minutes
FROM trips_of_named_routes
JOIN clean_frequencies USING (feed_id, trip_id)
GROUP BY ALL
ORDER BY feed_id, avg_headway_minutes NULLS FIRST, route_id
