SELECT child_column, greatest(parent_load - load_date, 0)::INTEGER AS wait_days, count(*) AS child_rows
FROM linked_rows
WHERE parent_load IS NOT NULL
GROUP BY ALL
