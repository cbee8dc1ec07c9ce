WITH RECURSIVE neighbours(feed_id, member, neighbour) AS MATERIALIZED (
    FROM (
        SELECT feed_id, from_stop_id, to_stop_id FROM stop_links
        UNION SELECT feed_id, to_stop_id, from_stop_id FROM stop_links
    )
),
reached AS (
    SELECT feed_id, stop_id, stop_id AS member FROM calls
    UNION
    SELECT feed_id, stop_id, neighbour FROM reached JOIN neighbours USING (feed_id, member)
)
SELECT *,
       rank() OVER (PARTITION BY feed_id ORDER BY component_size DESC, component_id) = 1 AS is_main
FROM (
    SELECT feed_id, stop_id, min(member) AS component_id, count(*) AS component_size
    FROM reached
    GROUP BY ALL
)
