SELECT feed_id, route_id, service_date, count(*) AS n_runs,
       sum(greatest(run_end_secs - run_start_secs, 0))::BIGINT AS vehicle_secs,
       min(run_start_secs) AS first_start_secs, max(run_end_secs) AS last_end_secs
FROM runs
JOIN keyed_trips USING (feed_id, trip_id)
JOIN running_dates USING (feed_id, service_id)
WHERE route_id IS NOT NULL
GROUP BY ALL
