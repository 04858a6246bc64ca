SELECT * FROM core_partsupp
