SELECT feed_id, route_id, round(avg(headway_secs) / 6) / 10 AS avg_headway_minutes
FROM trips_of_route_ids
JOIN clean_frequencies USING (feed_id, trip_id)
GROUP BY ALL
