SELECT feed_id, trip_id, service_id, block_id, lead(trip_id) OVER duty AS next_trip_id,
       lead(start_secs) OVER duty - end_secs AS layover_secs, layover_secs < 0 AS is_overlap,
       lead(first_stop_id) OVER duty = last_stop_id AS same_stop
FROM keyed_trips
JOIN trip_spans USING (feed_id, trip_id)
ANTI JOIN periods USING (feed_id, trip_id)
WHERE service_id IS NOT NULL AND block_id IS NOT NULL AND n_timed > 0
WINDOW duty AS (PARTITION BY feed_id, service_id, block_id ORDER BY start_secs, trip_id)
QUALIFY next_trip_id IS NOT NULL
