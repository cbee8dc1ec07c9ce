-- Uses the headers to repair mislabelled columns.
WITH contents(feed_id, table_name, key, content) AS (
    SELECT feed_id, 'routes', [route_id], json_merge_patch(to_json(it), '{"feed_id": null}')
    FROM keyed_routes AS it
    UNION ALL
    SELECT feed_id, 'stops', [stop_id], json_merge_patch(to_json(it), '{"feed_id": null}')
    FROM keyed_stops AS it
    UNION ALL
    SELECT feed_id, 'trips', [trip_id], json_merge_patch(to_json(it), '{"feed_id": null}')
    FROM keyed_trips AS it
    UNION ALL
    SELECT feed_id, 'stop_times', [trip_id, stop_sequence::VARCHAR],
           json_merge_patch(to_json(it), '{"feed_id": null}')
    FROM keyed_stop_times AS it
),
compared AS (
    FROM (SELECT feed_id, table_name, key, content::VARCHAR AS new_row FROM contents)
    FULL JOIN (
        SELECT next_feed_id AS feed_id, table_name, key, content::VARCHAR AS old_row
        FROM contents
        JOIN snapshots USING (feed_id)
    ) USING (feed_id, table_name, key)
)
SELECT publisher_id, feed_id, previous_feed_id, table_name,
       count(new_row) FILTER (old_row IS NULL) AS n_added,
       count(old_row) FILTER (new_row IS NULL) AS n_removed,
       count(*) FILTER (old_row != new_row) AS n_changed,
       count(*) FILTER (old_row = new_row) AS n_unchanged
FROM (SELECT *, unnest(['routes', 'stops', 'trips', 'stop_times']) AS table_name FROM snapshots)
LEFT JOIN compared USING (feed_id, table_name)
WHERE previous_feed_id IS NOT NULL
GROUP BY ALL
