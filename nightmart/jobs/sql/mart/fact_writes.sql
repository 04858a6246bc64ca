-- A complete row is written on the first night that has it, an unresolved one on every night.
SELECT * FROM fact_by_night
QUALIFY n_nationkey IS NULL
    OR night = min(night) OVER (PARTITION BY l_orderkey, l_partkey, l_suppkey, c_custkey, n_nationkey)
