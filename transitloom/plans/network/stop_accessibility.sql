WITH RECURSIVE quickest AS MATERIALIZED (
    SELECT feed_id, from_stop_id AS at_stop_id, to_stop_id, min(run_secs) AS cost
    FROM hops
    WHERE run_secs >= 0
    GROUP BY ALL
),
reached AS (
    SELECT feed_id, stop_id, stop_id AS at_stop_id, 0::BIGINT AS secs
    FROM calls
    WHERE departure_secs IS NOT NULL
    UNION
    SELECT feed_id, stop_id, to_stop_id, secs + cost
    FROM reached
    JOIN quickest USING (feed_id, at_stop_id)
    WHERE secs + cost <= 900
)
SELECT feed_id, stop_id, count(*) - 1 AS n_reachable,
       avg(secs) FILTER (at_stop_id != stop_id) AS mean_ride_secs
FROM (SELECT feed_id, stop_id, at_stop_id, min(secs) AS secs FROM reached GROUP BY ALL)
GROUP BY ALL
