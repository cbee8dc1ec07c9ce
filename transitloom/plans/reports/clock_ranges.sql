SELECT feed_id, route_id, min(departure_time) AS first_departure, max(arrival_time) AS last_arrival
FROM trips_of_route_ids
JOIN clean_stop_times USING (feed_id, trip_id)
GROUP BY ALL
