SELECT feed_id, route_id, count(DISTINCT trip_id) AS num_trips
FROM clean_routes
LEFT JOIN clean_trips USING (feed_id, route_id)
GROUP BY ALL
