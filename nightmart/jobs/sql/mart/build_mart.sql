SELECT 'fact' AS table_name, count(*) AS row_count, count(DISTINCT whole_row) AS distinct_keys,
    count(*) - count(n_nationkey) AS unresolved_rows
FROM build_fact AS whole_row
UNION ALL
SELECT 'dim_nation', count(*), count(DISTINCT n_nationkey), count(*) - count(r_name) FROM build_dim_nation
UNION ALL
SELECT 'dim_lineitem', count(*), count(DISTINCT l_orderkey), count(*) - count(ps_supplycost)
FROM build_dim_lineitem
UNION ALL SELECT 'dim_orders', count(*), count(DISTINCT o_orderkey), 0 FROM dim_orders
UNION ALL SELECT 'dim_customer', count(*), count(DISTINCT c_custkey), 0 FROM dim_customer
UNION ALL SELECT 'dim_supplier', count(*), count(DISTINCT s_suppkey), 0 FROM dim_supplier
UNION ALL SELECT 'dim_part', count(*), count(DISTINCT p_partkey), 0 FROM dim_part
