SELECT * EXCLUDE (load_date) FROM core_part
