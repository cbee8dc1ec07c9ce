WITH RECURSIVE connections AS MATERIALIZED (
    SELECT feed_id, from_stop_id AS stop_id, to_stop_id, departure_secs + shift AS departs, run_secs
    FROM hops
    JOIN runs USING (feed_id, trip_id)
    JOIN trips_of_the_day USING (feed_id, trip_id)
    WHERE run_secs >= 0
),
reached(feed_id, stop_id, arrival_secs) USING KEY (feed_id, stop_id) AS (
    SELECT feed_id, origin_stop_id, 28800::BIGINT FROM hubs
    UNION ALL
    SELECT reached.feed_id, to_stop_id, min(departs + run_secs)
    FROM reached
    JOIN connections USING (feed_id, stop_id)
    ANTI JOIN recurring.reached AS known
        ON known.feed_id = reached.feed_id AND known.stop_id = to_stop_id
        AND known.arrival_secs <= departs + run_secs
    WHERE departs >= reached.arrival_secs
    GROUP BY ALL
)
SELECT feed_id, stop_id, origin_stop_id, arrival_secs
FROM reached
JOIN hubs USING (feed_id)
