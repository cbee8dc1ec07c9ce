SELECT *, round(headway_secs / 6) / 10 AS headway_minutes
FROM clean_frequencies
JOIN trips_of_named_routes USING (feed_id, trip_id)
