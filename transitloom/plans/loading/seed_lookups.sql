SELECT 'route_type' AS lookup_name, code, description,
       count(feed_id) AS n_rows, count(DISTINCT feed_id) AS n_feeds
FROM route_type_lookup
LEFT JOIN clean_routes ON route_type = code
GROUP BY ALL
UNION ALL
SELECT 'exception_type', code, description, count(feed_id), count(DISTINCT feed_id)
FROM exception_type_lookup
LEFT JOIN clean_calendar_dates ON exception_type = code
GROUP BY ALL
