SELECT l_partkey, l_suppkey, count(*) AS line_rows, min(load_date) AS first_load
FROM core_lineitem ANTI JOIN core_partsupp ON l_partkey = ps_partkey AND l_suppkey = ps_suppkey
GROUP BY ALL
