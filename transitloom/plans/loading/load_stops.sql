FROM clean_stops
