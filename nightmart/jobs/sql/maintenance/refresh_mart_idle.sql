WITH sizes AS (
    SELECT table_name, coalesce(arg_max(row_count, load_date), 0) AS rows_before
    FROM mart_tables LEFT JOIN refresh_mart USING (table_name)
    GROUP BY ALL
), gains AS (
    SELECT *, if(table_name = 'fact', (SELECT count(*) FROM build_fact WHERE n_nationkey IS NULL), 0) AS rows_added
    FROM sizes
)
SELECT
    table_name,
    rows_before,
    rows_added,
    rows_before + rows_added AS rows_after,
    rows_added + CASE table_name
        WHEN 'fact' THEN (SELECT count(*) FROM fact_writes WHERE n_nationkey IS NULL)
        WHEN 'dim_nation' THEN (SELECT count(*) FROM refresh_dim_nation WHERE r_name IS NULL)
        WHEN 'dim_lineitem' THEN (SELECT count(*) FROM refresh_dim_lineitem WHERE ps_supplycost IS NULL)
        ELSE 0
    END AS unresolved_rows
FROM gains
