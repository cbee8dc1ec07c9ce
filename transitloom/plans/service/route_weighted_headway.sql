SELECT feed_id, route_id, service_id, count(*) AS n_periods,
       min(headway_secs) AS min_headway_secs, max(headway_secs) AS max_headway_secs,
       sum((end_secs - start_secs) * headway_secs::HUGEINT) / sum(end_secs - start_secs) / 60
           AS weighted_headway_minutes
FROM periods
JOIN keyed_trips USING (feed_id, trip_id)
WHERE route_id IS NOT NULL AND service_id IS NOT NULL
GROUP BY ALL
