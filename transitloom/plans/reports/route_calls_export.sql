SELECT feed_id, trip_id, stop_sequence, stop_id, stop_name, stop_lat, stop_lon,
       arrival_time, departure_time, service_id, route_id, route_long_name,
       description AS route_type, agency_name
FROM keyed_stop_times
JOIN keyed_trips USING (feed_id, trip_id)
JOIN keyed_routes AS routes USING (feed_id, route_id)
JOIN keyed_stops USING (feed_id, stop_id)
LEFT JOIN keyed_agency USING (feed_id, agency_id)
LEFT JOIN route_type_lookup ON code = routes.route_type
