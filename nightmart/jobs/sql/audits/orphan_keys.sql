SELECT child_column, key AS missing_key, count(*) AS child_rows, min(load_date) AS first_load
FROM linked_rows
WHERE parent_load IS NULL
GROUP BY ALL
