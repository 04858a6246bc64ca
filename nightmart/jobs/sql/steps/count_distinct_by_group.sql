SELECT n_nationkey, count(DISTINCT c_custkey) AS customer_number FROM build_fact GROUP BY ALL
