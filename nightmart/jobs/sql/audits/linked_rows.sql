-- Every link from a CORE row to a parent, with the first night of that parent if it ever came.
WITH links AS (
    SELECT 'n_regionkey' AS child_column, 'raw_region' AS parent, n_regionkey AS key, load_date FROM core_nation
    UNION ALL SELECT 'c_nationkey', 'raw_nation', c_nationkey, load_date FROM core_customer
    UNION ALL SELECT 's_nationkey', 'raw_nation', s_nationkey, load_date FROM core_supplier
    UNION ALL SELECT 'ps_partkey', 'raw_part', ps_partkey, load_date FROM core_partsupp
    UNION ALL SELECT 'ps_suppkey', 'raw_supplier', ps_suppkey, load_date FROM core_partsupp
    UNION ALL SELECT 'o_custkey', 'raw_customer', o_custkey, load_date FROM core_orders
    UNION ALL SELECT 'l_orderkey', 'raw_orders', l_orderkey, load_date FROM core_lineitem
    UNION ALL SELECT 'l_partkey', 'raw_part', l_partkey, load_date FROM core_lineitem
    UNION ALL SELECT 'l_suppkey', 'raw_supplier', l_suppkey, load_date FROM core_lineitem
), parents AS (
    SELECT table_name AS parent, key_1 AS key, min(load_date) AS parent_load
    FROM keyed_rows WHERE NOT is_unfit GROUP BY ALL
)
SELECT * FROM links LEFT JOIN parents USING (parent, key) WHERE key IS NOT NULL
