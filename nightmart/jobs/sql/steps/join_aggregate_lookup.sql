SELECT n_nationkey, customer_number, n_name
FROM count_distinct_by_group LEFT JOIN build_dim_nation USING (n_nationkey)
