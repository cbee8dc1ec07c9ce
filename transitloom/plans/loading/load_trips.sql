FROM clean_trips
