-- Uses the headers to repair mislabelled columns.
SELECT feed_id, table_name, column_name, count(*) AS n_rows,
       count(*) FILTER (raw_value IS NULL) AS n_null,
       count(*) FILTER (is_token) AS n_tokens,
       count(*) FILTER (NOT is_token AND cleaned_value IS NULL) AS n_unparsed,
       count(*) FILTER (kind = 'clock' AND cleaned_value != raw_value) AS n_padded
FROM cells
GROUP BY ALL
