FROM route_spans
ORDER BY feed_id, first_departure NULLS FIRST, route_id
