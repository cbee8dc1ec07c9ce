SELECT table_name, count(feed_id) AS row_count
FROM input_tables
LEFT JOIN table_rows USING (table_name)
GROUP BY ALL
UNION ALL VALUES ('route_type', 10), ('exception_type', 2)
