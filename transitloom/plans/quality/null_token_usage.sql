-- Uses the headers to repair mislabelled columns.
SELECT feed_id, table_name, column_name, raw_value, count(*) AS n_rows
FROM cells
WHERE is_token
GROUP BY ALL
