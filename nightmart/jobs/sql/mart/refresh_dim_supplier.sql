SELECT * EXCLUDE (s_nationkey, load_date) FROM core_supplier
QUALIFY load_date = min(load_date) OVER (PARTITION BY s_suppkey)
