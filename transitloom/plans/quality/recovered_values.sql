SELECT feed_id, 'stop_times' AS table_name, 'drop_off_type' AS column_name,
       drop_off_time AS raw_value, count(*) AS n_rows
FROM raw_stop_times
JOIN mislabelled_feeds USING (feed_id)
WHERE drop_off_time IS NOT NULL
GROUP BY ALL
