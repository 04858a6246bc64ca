SELECT
    n_nationkey,
    c_mktsegment,
    count(DISTINCT c_custkey) AS customer_number,
    count(DISTINCT l_orderkey) AS order_number
FROM build_fact JOIN dim_customer USING (c_custkey)
GROUP BY ALL
