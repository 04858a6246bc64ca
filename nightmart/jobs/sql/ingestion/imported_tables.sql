WITH layouts AS (
    SELECT replace(regexp_extract(file_name, 'h_(\w+)', 1), 'order', 'orders') AS feed, count(*) + 1 AS column_count
    FROM declared_columns
    GROUP BY ALL
), sizes AS (
    SELECT feed, column_count, count(is_unfit) AS raw_rows, count(*) FILTER (NOT is_unfit) AS core_rows
    FROM layouts LEFT JOIN keyed_rows ON table_name = 'raw_' || feed
    GROUP BY ALL
)
SELECT
    unnest(['raw', 'core']) AS layer,
    feed AS table_name,
    column_count::INTEGER AS column_count,
    unnest([raw_rows - coalesce(refused, 0), core_rows - coalesce(refused_fit, 0)]) AS row_count
FROM sizes LEFT JOIN too_wide_rows ON too_wide_rows.table_name = 'raw_' || feed
