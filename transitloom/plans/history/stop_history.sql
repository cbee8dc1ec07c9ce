SELECT publisher_id, stop_id,
       row_number() OVER (PARTITION BY publisher_id, stop_id ORDER BY min(snapshot_no))
           AS version_no,
       stop_name, stop_lat, stop_lon, first(feed_id ORDER BY snapshot_no) AS from_feed_id,
       last(next_feed_id ORDER BY snapshot_no) AS until_feed_id, until_feed_id IS NULL AS is_current
FROM (
    SELECT *, snapshot_no - row_number() OVER (
                  PARTITION BY publisher_id, stop_id, stop_name, stop_lat, stop_lon
                  ORDER BY snapshot_no
              ) AS stretch
    FROM keyed_stops
    JOIN snapshots USING (feed_id)
)
GROUP BY publisher_id, stop_id, stop_name, stop_lat, stop_lon, stretch
