-- Uses the headers to repair mislabelled columns.
WITH RECURSIVE rides AS MATERIALIZED (
    SELECT DISTINCT feed_id, boards.stop_id, leaves.stop_id AS exit_stop_id
    FROM calls AS boards
    JOIN calls AS leaves USING (feed_id, trip_id)
    WHERE boards.place < leaves.place
      AND boards.pickup_type IS DISTINCT FROM 1 AND leaves.drop_off_type IS DISTINCT FROM 1
),
reached(feed_id, stop_id, n_rides) USING KEY (feed_id, stop_id) AS (
    SELECT feed_id, origin_stop_id, 0::BIGINT FROM hubs
    UNION ALL
    SELECT DISTINCT reached.feed_id, exit_stop_id, reached.n_rides + 1
    FROM reached
    JOIN rides USING (feed_id, stop_id)
    ANTI JOIN recurring.reached AS known
        ON known.feed_id = reached.feed_id AND known.stop_id = exit_stop_id
)
SELECT feed_id, stop_id, origin_stop_id, n_rides
FROM (SELECT DISTINCT feed_id, stop_id FROM calls)
JOIN hubs USING (feed_id)
LEFT JOIN reached USING (feed_id, stop_id)
