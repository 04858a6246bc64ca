SELECT DISTINCT * EXCLUDE (load_date) FROM core_lineitem
