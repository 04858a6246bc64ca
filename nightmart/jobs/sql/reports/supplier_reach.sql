SELECT
    s_suppkey,
    min(s_name) AS s_name,
    count(DISTINCT l_partkey) AS product_number,
    count(DISTINCT l_orderkey) AS order_number,
    count(DISTINCT c_custkey) AS customer_number,
    count(DISTINCT n_nationkey) AS nation_number
FROM dim_supplier LEFT JOIN build_fact ON l_suppkey = s_suppkey
GROUP BY s_suppkey
