SELECT publisher_id, feed_id, coalesce(published_at, received_at)::DATE AS snapshot_date,
       source_url, count(*) OVER (PARTITION BY publisher_id) AS n_deliveries
FROM feeds
QUALIFY row_number() OVER (
    PARTITION BY publisher_id ORDER BY coalesce(published_at, received_at) DESC, feed_id DESC
) = 1
