SELECT feed_id, trip_id, route_id, service_id,
       coalesce(n_calls, 0) AS n_calls, coalesce(n_timed, 0) AS n_timed,
       first_stop_id, last_stop_id, start_secs, end_secs, end_secs - start_secs AS duration_secs,
       coalesce(n_calls > 1 AND first_stop_id = last_stop_id, false) AS is_loop
FROM keyed_trips
LEFT JOIN trip_spans USING (feed_id, trip_id)
