SELECT
    l_orderkey, l_linenumber, l_partkey, l_suppkey, o_custkey, o_orderdate,
    (core_orders.load_date - core_lineitem.load_date)::INTEGER AS order_lag_days
FROM core_lineitem JOIN core_orders ON o_orderkey = l_orderkey
WHERE abs(order_lag_days) <= 2
