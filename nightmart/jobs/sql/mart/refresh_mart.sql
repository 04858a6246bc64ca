WITH merged AS (
    SELECT 'dim_nation' AS table_name, n_nationkey AS key, night FROM dim_nation_by_night
    UNION ALL SELECT 'dim_lineitem', l_orderkey, night FROM dim_lineitem_by_night
    UNION ALL SELECT 'dim_orders', o_orderkey, night FROM nights JOIN core_orders ON load_date <= night
    UNION ALL SELECT 'dim_customer', c_custkey, night FROM nights JOIN core_customer ON load_date <= night
    UNION ALL SELECT 'dim_supplier', s_suppkey, night FROM nights JOIN core_supplier ON load_date <= night
), writes AS (
    SELECT table_name, night FROM merged QUALIFY night = min(night) OVER (PARTITION BY table_name, key)
    UNION ALL SELECT 'fact', night FROM fact_writes
    UNION ALL SELECT 'dim_part', night FROM nights JOIN core_part ON load_date <= night
), counts AS (
    SELECT night AS load_date, table_name, count(writes.night) AS rows_written
    FROM (SELECT night, unnest((SELECT list(table_name) FROM mart_tables)) AS table_name FROM nights)
    LEFT JOIN writes USING (table_name, night)
    GROUP BY ALL
)
SELECT *, if(
    table_name = 'dim_part', rows_written, sum(rows_written) OVER (PARTITION BY table_name ORDER BY load_date)
)::BIGINT AS row_count
FROM counts
