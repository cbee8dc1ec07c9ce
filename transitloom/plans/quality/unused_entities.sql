SELECT DISTINCT * FROM (
    SELECT feed_id, 'agency', agency_id
    FROM clean_agency ANTI JOIN clean_routes USING (feed_id, agency_id)
    UNION ALL
    SELECT feed_id, 'routes', route_id
    FROM clean_routes ANTI JOIN clean_trips USING (feed_id, route_id)
    UNION ALL
    SELECT feed_id, 'calendar', service_id
    FROM clean_calendar ANTI JOIN clean_trips USING (feed_id, service_id)
    UNION ALL
    SELECT feed_id, 'shapes', shape_id
    FROM clean_shapes ANTI JOIN clean_trips USING (feed_id, shape_id)
    UNION ALL
    SELECT feed_id, 'trips', trip_id
    FROM clean_trips ANTI JOIN clean_stop_times USING (feed_id, trip_id)
    UNION ALL
    SELECT feed_id, 'stops', stop_id
    FROM clean_stops ANTI JOIN clean_stop_times USING (feed_id, stop_id)
) AS unused(feed_id, table_name, entity_id)
WHERE entity_id IS NOT NULL
