SELECT ['mode', 'agency', 'feed', 'all'][1 + bit_count(grouping(feed_id, agency_id, route_type))]
           AS level_name,
       feed_id, agency_id, route_type,
       count(DISTINCT [feed_id, route_id]) AS n_routes,
       count(DISTINCT [feed_id, trip_id]) FILTER (trip_id IS NOT NULL) AS n_trips,
       count(stop_id) AS n_calls,
       count(DISTINCT [feed_id, stop_id]) FILTER (stop_id IS NOT NULL) AS n_stops
FROM keyed_routes
LEFT JOIN keyed_trips USING (feed_id, route_id)
LEFT JOIN keyed_stop_times USING (feed_id, trip_id)
GROUP BY ROLLUP (feed_id, agency_id, route_type)
HAVING count(*) > 0
