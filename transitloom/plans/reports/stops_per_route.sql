SELECT feed_id, route_id, route_long_name, count(DISTINCT stop_id) AS stops_served
FROM trips_of_named_routes
JOIN clean_stop_times USING (feed_id, trip_id)
GROUP BY ALL
ORDER BY feed_id, stops_served DESC, route_id
