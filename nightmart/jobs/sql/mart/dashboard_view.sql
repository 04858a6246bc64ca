WITH buyers AS (SELECT n_nationkey, count(DISTINCT c_custkey) AS customer_number FROM refresh_fact GROUP BY ALL)
SELECT customer_number, n_name
FROM buyers LEFT JOIN refresh_dim_nation USING (n_nationkey)
ORDER BY customer_number DESC, n_name NULLS FIRST
