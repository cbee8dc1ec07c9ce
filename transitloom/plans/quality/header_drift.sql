WITH delivered AS (SELECT feed_id, table_name, unnest(header) AS column_name FROM headers),
declared AS (
    SELECT feed_id, table_name, unnest(stored) AS column_name
    FROM headers
    JOIN input_tables USING (table_name)
),
differences AS (
    SELECT *, table_name = 'stop_times' AND feed_id IN (FROM mislabelled_feeds) AS is_mislabelled
    FROM (
        SELECT *, 'missing' AS finding FROM (FROM declared EXCEPT FROM delivered)
        UNION ALL SELECT *, 'unknown' FROM (FROM delivered EXCEPT FROM declared)
    )
    WHERE column_name IS NOT NULL
)
SELECT feed_id, table_name, column_name,
       if(is_mislabelled AND column_name = 'drop_off_time', 'renamed', finding) AS finding
FROM differences
WHERE NOT (is_mislabelled AND column_name = 'drop_off_type')
