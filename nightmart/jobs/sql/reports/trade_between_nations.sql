SELECT
    s_nationkey AS supplier_nationkey,
    n_nationkey AS customer_nationkey,
    count(DISTINCT l_orderkey) AS order_number,
    count(DISTINCT l_suppkey) AS supplier_number,
    count(DISTINCT c_custkey) AS customer_number
FROM build_fact LEFT JOIN core_supplier ON s_suppkey = l_suppkey
GROUP BY ALL
