SELECT feed_id, stop_id,
       strftime(service_date + to_seconds(departure_secs + shift), '%H:%M:%S') AS departure_time,
       route_id, coalesce(stop_headsign, trip_headsign) AS headsign, trip_id, service_date,
       run_start_secs, stop_sequence
FROM runs
JOIN calls USING (feed_id, trip_id)
JOIN keyed_trips USING (feed_id, trip_id)
JOIN running_dates USING (feed_id, service_id)
WHERE place < last_place AND pickup_type IS DISTINCT FROM 1 AND departure_secs + shift >= 0
  AND service_date = DATE '2025-06-11' - ((departure_secs + shift) // 86400)::INTEGER
