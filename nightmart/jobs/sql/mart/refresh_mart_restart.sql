-- let nights = last_two_nights
WITH merged_twice AS (SELECT count(*) AS rows FROM build_fact WHERE n_nationkey IS NULL)
SELECT
    table_name,
    coalesce(arg_min(row_count, load_date), 0) AS rows_before,
    coalesce(arg_max(row_count, load_date), 0)
        + if(table_name = 'fact', (SELECT rows FROM merged_twice), 0) AS rows_after
FROM refresh_mart
GROUP BY table_name
