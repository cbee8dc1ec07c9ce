-- Uses the headers to repair mislabelled columns.
SELECT feed_id, table_name, column_name, raw_value, cleaned_value::BIGINT AS cleaned_value,
       count(*) AS n_rows
FROM cells
WHERE kind = 'integer' AND raw_value IS DISTINCT FROM cells.cleaned_value
GROUP BY ALL
