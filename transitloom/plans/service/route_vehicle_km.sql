SELECT feed_id, route_id, date_trunc('month', service_date)::DATE AS month_start,
       count(*) AS n_journeys, count(*) - count(length_m) AS n_unmeasured,
       coalesce(sum(length_m), 0) / 1000 AS vehicle_km
FROM keyed_trips
JOIN running_dates USING (feed_id, service_id)
LEFT JOIN headway_starts USING (feed_id, trip_id)
LEFT JOIN measured_shapes USING (feed_id, shape_id)
WHERE route_id IS NOT NULL
GROUP BY ALL
