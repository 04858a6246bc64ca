SELECT DISTINCT n_nationkey, c_custkey, date_trunc('month', o_orderdate)::DATE AS order_month
FROM build_fact JOIN dim_orders ON o_orderkey = l_orderkey
WHERE c_custkey IS NOT NULL AND o_orderdate IS NOT NULL
