-- Uses the headers to repair mislabelled columns.
SELECT publisher_id, first_feed_id, feed_id,
       coalesce(max(row_count) FILTER (table_name = 'routes'), 0) AS n_routes,
       coalesce(max(row_count) FILTER (table_name = 'stops'), 0) AS n_stops,
       coalesce(max(row_count) FILTER (table_name = 'trips'), 0) AS n_trips,
       coalesce(max(row_count) FILTER (table_name = 'stop_times'), 0) AS n_stop_times
FROM (
    SELECT publisher_id,
           last(feed_id ORDER BY snapshot_at, feed_id)
               FILTER (accepted AND received_at < TIMESTAMP '2025-04-01') AS first_feed_id,
           last(feed_id ORDER BY snapshot_at, feed_id) FILTER (accepted) AS feed_id
    FROM folder_feeds
    JOIN verdicts USING (feed_id)
    GROUP BY publisher_id
)
LEFT JOIN table_sizes USING (feed_id)
GROUP BY ALL
