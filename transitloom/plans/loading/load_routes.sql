FROM clean_routes
