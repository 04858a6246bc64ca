SELECT l_orderkey, l_partkey, l_suppkey, c_custkey, n_nationkey
FROM core_lineitem
LEFT JOIN core_orders ON o_orderkey = l_orderkey
LEFT JOIN core_customer ON c_custkey = o_custkey
LEFT JOIN core_nation ON n_nationkey = c_nationkey
