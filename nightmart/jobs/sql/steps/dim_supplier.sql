SELECT * EXCLUDE (s_nationkey, load_date) FROM core_supplier
