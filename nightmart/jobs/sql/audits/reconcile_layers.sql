WITH marked AS (
    SELECT *, min(load_date) FILTER (NOT is_unfit) OVER (PARTITION BY table_name, key_1, key_2) AS first_load
    FROM keyed_rows
)
SELECT
    table_name,
    load_date,
    count(*) AS raw_rows,
    count(*) FILTER (NOT is_unfit) AS core_rows,
    count(*) FILTER (is_unfit) AS unfit_rows,
    count(DISTINCT (key_1, key_2)) FILTER (key_1 IS NOT NULL AND load_date = first_load) AS new_keys
FROM marked
GROUP BY ALL
