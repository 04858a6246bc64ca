-- How many rows of each RAW table hold a text over its RAW width, and how many of those would have fitted CORE.
WITH delivered AS (
    SELECT 'raw_region' AS table_name, to_json(t) AS cells FROM raw_region t
    UNION ALL SELECT 'raw_nation', to_json(t) FROM raw_nation t
    UNION ALL SELECT 'raw_customer', to_json(t) FROM raw_customer t
    UNION ALL SELECT 'raw_supplier', to_json(t) FROM raw_supplier t
    UNION ALL SELECT 'raw_part', to_json(t) FROM raw_part t
    UNION ALL SELECT 'raw_partsupp', to_json(t) FROM raw_partsupp t
    UNION ALL SELECT 'raw_orders', to_json(t) FROM raw_orders t
    UNION ALL SELECT 'raw_lineitem', to_json(t) FROM raw_lineitem t
), cells AS (
    SELECT *, cells ->> column_name AS raw_value
    FROM (SELECT *, row_number() OVER () AS row_no, unnest(json_keys(cells)) AS column_name FROM delivered)
), verdicts AS (
    SELECT table_name, row_no, bool_or(length(raw_value) > raw_width) AS is_too_wide, count(reason) = 0 AS is_fit
    FROM cells
    JOIN declared_columns USING (column_name)
    LEFT JOIN (SELECT DISTINCT column_name, raw_value, reason FROM core_rejects) USING (column_name, raw_value)
    GROUP BY ALL
)
SELECT table_name, count(*) AS refused, count(*) FILTER (is_fit) AS refused_fit
FROM verdicts
WHERE is_too_wide
GROUP BY ALL
