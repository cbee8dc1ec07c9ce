SELECT date_trunc('week', coalesce(published_at, received_at))::DATE AS week_start,
       count(*) AS n_deliveries, count(*) - count(published_at) AS n_undated,
       count(*) FILTER (received_at - published_at > INTERVAL 168 HOURS) AS n_late,
       coalesce(sum(octet_length(archive)), 0)::BIGINT AS archive_bytes
FROM feeds
GROUP BY ALL
