FROM clean_frequencies
JOIN trips_of_named_routes USING (feed_id, trip_id)
