SELECT feed_id, route_id, count(DISTINCT stop_id) AS stops_served
FROM trips_of_route_ids
JOIN clean_stop_times USING (feed_id, trip_id)
GROUP BY ALL
