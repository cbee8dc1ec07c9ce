-- Uses the headers to repair mislabelled columns.
SELECT floor(lat * 128)::BIGINT AS cell_lat, floor(lon * 128)::BIGINT AS cell_lon,
       count(DISTINCT publisher_id) AS n_publishers, count(DISTINCT [feed_id, stop_id]) AS n_stops,
       count(trip_id) AS n_calls
FROM current_stops
LEFT JOIN keyed_stop_times USING (feed_id, stop_id)
GROUP BY ALL
