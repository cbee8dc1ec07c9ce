WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY feed_id) AS n
    FROM (SELECT DISTINCT feed_id, stop_id FROM calls)
),
shares AS MATERIALIZED (
    FROM (
        SELECT feed_id, from_stop_id AS stop_id, to_stop_id,
               weight / sum(weight) OVER (PARTITION BY feed_id, from_stop_id) AS share
        FROM stop_links
        UNION ALL
        SELECT giver.feed_id, giver.stop_id, taker.stop_id, 1 / giver.n
        FROM nodes AS giver
        JOIN nodes AS taker USING (feed_id)
        ANTI JOIN stop_links ON stop_links.feed_id = giver.feed_id AND from_stop_id = giver.stop_id
        UNION ALL
        SELECT feed_id, stop_id, stop_id, 0 FROM nodes
    )
),
scores AS (
    SELECT feed_id, stop_id, n, 0 AS step, 1 / n AS score FROM nodes
    UNION ALL
    SELECT feed_id, to_stop_id, n, step + 1, 0.15 / n + 0.85 * sum(score * share)
    FROM scores
    JOIN shares USING (feed_id, stop_id)
    WHERE step < 20
    GROUP BY feed_id, to_stop_id, n, step
)
SELECT feed_id, stop_id, score FROM scores WHERE step = 20
