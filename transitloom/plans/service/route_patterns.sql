SELECT feed_id, route_id, direction_id,
       row_number() OVER (
           PARTITION BY feed_id, route_id, direction_id ORDER BY count(*) DESC, min(trip_id)
       ) AS pattern_rank,
       stop_ids, count(*) AS n_trips, min(trip_id) AS first_trip_id
FROM (SELECT feed_id, trip_id, list(stop_id ORDER BY place) AS stop_ids FROM calls GROUP BY ALL)
JOIN keyed_trips USING (feed_id, trip_id)
WHERE route_id IS NOT NULL
GROUP BY feed_id, route_id, direction_id, stop_ids
