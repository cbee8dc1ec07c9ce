FROM all_table_sizes
ORDER BY feed_id, table_name
