SELECT DISTINCT feed_id, route_id, route_long_name, description AS route_type
FROM clean_routes AS routes
JOIN route_type_lookup ON code = routes.route_type
