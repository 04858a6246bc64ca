-- The fact as it would be built afresh on each night.
SELECT night, l_orderkey, l_partkey, l_suppkey, c_custkey, n_nationkey
FROM nights
JOIN core_lineitem ON core_lineitem.load_date <= night
LEFT JOIN core_orders ON o_orderkey = l_orderkey AND core_orders.load_date <= night
LEFT JOIN core_customer ON c_custkey = o_custkey AND core_customer.load_date <= night
LEFT JOIN core_nation ON n_nationkey = c_nationkey AND core_nation.load_date <= night
