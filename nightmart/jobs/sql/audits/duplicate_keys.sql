SELECT
    table_name, key_1, key_2,
    count(*) AS row_count,
    count(DISTINCT version) AS versions,
    min(load_date) AS first_load,
    max(load_date) AS last_load
FROM keyed_rows
WHERE NOT is_unfit AND key_1 IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
