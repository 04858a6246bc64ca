SELECT * EXCLUDE (night) FROM fact_by_night
QUALIFY night = min(night) OVER (PARTITION BY l_orderkey, l_partkey, l_suppkey, c_custkey, n_nationkey)
