SELECT feed_id, table_name, column_name,
       count(raw_value) AS n_given, count(cleaned_value) AS n_parsed,
       min(cleaned_value::DOUBLE) AS min_value, max(cleaned_value::DOUBLE) AS max_value
FROM cells
WHERE kind = 'real'
GROUP BY ALL
