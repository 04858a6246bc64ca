SELECT * EXCLUDE (load_date) FROM core_partsupp
QUALIFY load_date = min(load_date) OVER (PARTITION BY ps_partkey, ps_suppkey)
