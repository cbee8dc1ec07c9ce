SELECT DISTINCT feed_id, route_id, trip_id
FROM clean_routes
LEFT JOIN trips_of_route_ids USING (feed_id, route_id)
