SELECT 'raw' AS layer, column_name, reason, count(*) AS refusals FROM staged_line_errors GROUP BY ALL
UNION ALL
SELECT 'core', column_name, reason, sum(occurrences)::BIGINT FROM core_rejects GROUP BY ALL
