SELECT * EXCLUDE (o_custkey, load_date) FROM core_orders
