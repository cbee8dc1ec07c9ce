FROM clean_stop_times
JOIN trips_of_named_routes USING (feed_id, trip_id)
