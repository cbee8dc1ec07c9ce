-- Uses the headers to repair mislabelled columns.
SELECT feed_id, table_name, sum(count(n)) OVER (PARTITION BY feed_id) = 0 AS passed, row_count,
       coalesce(sum(n) FILTER (kind = 'null'), 0)::BIGINT AS n_not_null,
       coalesce(sum(n) FILTER (kind = 'key'), 0)::BIGINT AS n_primary_key,
       coalesce(sum(n) FILTER (kind = 'domain'), 0)::BIGINT AS n_domain,
       coalesce(sum(n) FILTER (kind = 'orphan'), 0)::BIGINT AS n_foreign_key
FROM all_table_sizes
LEFT JOIN (
    SELECT feed_id, table_name, 'null' AS kind, n_rows AS n FROM null_violations
    UNION ALL SELECT feed_id, table_name, 'key', n_rows FROM key_violations
    UNION ALL SELECT feed_id, table_name, 'domain', n_rows FROM domain_violations
    UNION ALL SELECT feed_id, table_name, 'orphan', n_rows FROM orphan_violations
) USING (feed_id, table_name)
WHERE feed_id IN (SELECT feed_id FROM table_rows)
GROUP BY feed_id, table_name, row_count
