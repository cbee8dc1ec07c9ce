FROM stop_distances
WHERE distance_m <= 200 AND [feed_id_a, stop_id_a] < [feed_id_b, stop_id_b]
