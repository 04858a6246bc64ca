SELECT * FROM join_aggregate_lookup ORDER BY customer_number DESC, n_name NULLS FIRST
