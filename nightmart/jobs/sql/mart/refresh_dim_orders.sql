SELECT * EXCLUDE (o_custkey, load_date) FROM core_orders
QUALIFY load_date = min(load_date) OVER (PARTITION BY o_orderkey)
