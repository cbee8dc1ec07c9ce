-- Uses the headers to repair mislabelled columns.
SELECT feed_id, table_name, 'published' AS status, row_count
FROM verdicts
JOIN all_table_sizes USING (feed_id)
WHERE accepted
UNION ALL
SELECT feed_id, NULL, 'rejected', NULL FROM verdicts WHERE NOT accepted
