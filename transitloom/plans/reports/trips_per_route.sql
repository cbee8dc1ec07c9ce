FROM route_trip_counts
ORDER BY feed_id, num_trips DESC, route_id NULLS FIRST
