SELECT feed_id, table_name, column_name, raw_value, cleaned_value, count(*) AS n_rows
FROM cells
WHERE kind = 'clock' AND raw_value IS DISTINCT FROM cleaned_value
GROUP BY ALL
