FROM route_trip_counts
QUALIFY row_number() OVER (
    PARTITION BY feed_id
    ORDER BY num_trips DESC, route_id NULLS FIRST, route_long_name NULLS FIRST, route_type
) <= 5
ORDER BY feed_id, num_trips DESC, route_id NULLS FIRST, route_long_name NULLS FIRST, route_type
