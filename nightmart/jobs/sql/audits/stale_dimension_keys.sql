WITH latest_orders AS (
    SELECT * EXCLUDE (o_custkey, load_date) FROM core_orders
    QUALIFY load_date = max(load_date) OVER (PARTITION BY o_orderkey)
), latest_customers AS (
    SELECT * EXCLUDE (c_nationkey, load_date) FROM core_customer
    QUALIFY load_date = max(load_date) OVER (PARTITION BY c_custkey)
), latest_suppliers AS (
    SELECT * EXCLUDE (s_nationkey, load_date) FROM core_supplier
    QUALIFY load_date = max(load_date) OVER (PARTITION BY s_suppkey)
), stale AS (
    SELECT 'orders' AS feed, o_orderkey AS key_value FROM (FROM latest_orders EXCEPT FROM refresh_dim_orders)
    UNION SELECT 'customer', c_custkey FROM (FROM latest_customers EXCEPT FROM refresh_dim_customer)
    UNION SELECT 'supplier', s_suppkey FROM (FROM latest_suppliers EXCEPT FROM refresh_dim_supplier)
)
SELECT 'dim_' || feed AS table_name, key_value, min(load_date) AS stored_load, max(load_date) AS latest_load
FROM stale JOIN keyed_rows ON keyed_rows.table_name = 'raw_' || feed AND key_1 = key_value
WHERE NOT is_unfit
GROUP BY feed, key_value
