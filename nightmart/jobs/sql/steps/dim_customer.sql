SELECT * EXCLUDE (c_nationkey, load_date) FROM core_customer
