WITH buying AS (SELECT DISTINCT o_custkey FROM core_orders JOIN core_lineitem ON l_orderkey = o_orderkey)
SELECT
    n_nationkey,
    count(DISTINCT c_custkey) AS customers,
    count(DISTINCT o_custkey) AS buyers,
    buyers / nullif(customers, 0) AS buyer_share
FROM core_nation
LEFT JOIN core_customer ON c_nationkey = n_nationkey
LEFT JOIN buying ON o_custkey = c_custkey
GROUP BY n_nationkey
