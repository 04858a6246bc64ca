WITH keys AS (
    SELECT 'l_orderkey' AS column_name, l_orderkey AS key_value FROM raw_lineitem
    UNION ALL SELECT 'l_partkey', l_partkey FROM raw_lineitem
    UNION ALL SELECT 'l_suppkey', l_suppkey FROM raw_lineitem
    UNION ALL SELECT 'o_custkey', o_custkey FROM raw_orders
)
SELECT column_name, key_value, count(*) AS approx_rows
FROM keys
GROUP BY column_name, key_value
QUALIFY 100 * count(*) >= sum(count(*)) OVER (PARTITION BY column_name)
