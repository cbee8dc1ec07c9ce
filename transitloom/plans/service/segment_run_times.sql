SELECT feed_id, route_id, from_stop_id, to_stop_id, count(*) AS n_hops,
       min(run_secs) AS min_secs, median(run_secs) AS median_secs, max(run_secs) AS max_secs
FROM hops
JOIN keyed_trips USING (feed_id, trip_id)
WHERE route_id IS NOT NULL AND run_secs >= 0
GROUP BY ALL
