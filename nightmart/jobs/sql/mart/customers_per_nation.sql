SELECT count(DISTINCT c_custkey) AS customer_number, n_name
FROM lineitem
LEFT JOIN orders ON o_orderkey = l_orderkey
LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN nation ON n_nationkey = c_nationkey
GROUP BY n_nationkey, n_name
ORDER BY customer_number DESC, n_name NULLS FIRST
