SELECT
    'raw_' || if(file_name = 'h_order.dsv', 'orders', file_name[3:-5]) AS table_name,
    column_name,
    count(load_date) AS row_count,
    count(load_date) - count(raw_value) AS null_count,
    (max(length(raw_value)) FILTER (kind <> 'integer'))::INTEGER AS max_length,
    count(DISTINCT raw_value) AS distinct_values
FROM declared_columns LEFT JOIN raw_values USING (column_name)
GROUP BY file_name, column_name
