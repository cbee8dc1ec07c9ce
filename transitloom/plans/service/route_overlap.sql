WITH served AS (
    SELECT feed_id, route_id, list(DISTINCT stop_id) AS stop_ids
    FROM calls
    JOIN keyed_trips USING (feed_id, trip_id)
    GROUP BY ALL
)
SELECT feed_id, a.route_id AS route_id_a, b.route_id AS route_id_b,
       len(list_intersect(a.stop_ids, b.stop_ids)) AS n_shared,
       len(list_distinct(a.stop_ids || b.stop_ids)) AS n_union, n_shared / n_union AS similarity
FROM served AS a
JOIN served AS b USING (feed_id)
WHERE a.route_id < b.route_id AND similarity >= 0.25
