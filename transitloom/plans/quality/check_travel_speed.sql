SELECT hop.feed_id, trip_id, stop_sequence, from_stop_id, to_stop_id,
       12742000 * asin(least(1, list_distance(a.spot, b.spot) / 2)) AS distance_m, run_secs,
       3.6 * distance_m / greatest(run_secs, 60) AS speed_kmh
FROM hops AS hop
LEFT JOIN keyed_trips USING (feed_id, trip_id)
LEFT JOIN keyed_routes USING (feed_id, route_id)
JOIN located_stops AS a ON a.feed_id = hop.feed_id AND a.stop_id = from_stop_id
JOIN located_stops AS b ON b.feed_id = hop.feed_id AND b.stop_id = to_stop_id
WHERE run_secs >= 0 AND speed_kmh > if(route_type = 2, 500, 150)
