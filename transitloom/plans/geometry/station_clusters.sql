WITH RECURSIVE neighbours AS MATERIALIZED (
    SELECT [feed_id_a, stop_id_a] AS member, [feed_id_b, stop_id_b] AS neighbour
    FROM stop_distances
    WHERE distance_m <= 100
),
reached AS (
    SELECT feed_id, stop_id, [feed_id, stop_id] AS member FROM current_stops
    UNION
    SELECT feed_id, stop_id, neighbour FROM reached JOIN neighbours USING (member)
)
SELECT feed_id, stop_id, min(member)[1] AS station_feed_id, min(member)[2] AS station_stop_id,
       count(*) AS n_stops, count(DISTINCT member[1]) AS n_feeds
FROM reached
GROUP BY ALL
