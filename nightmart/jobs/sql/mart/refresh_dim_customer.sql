SELECT * EXCLUDE (c_nationkey, load_date) FROM core_customer
QUALIFY load_date = min(load_date) OVER (PARTITION BY c_custkey)
