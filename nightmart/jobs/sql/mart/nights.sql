SELECT DISTINCT load_date AS night FROM raw_region
UNION SELECT load_date FROM raw_nation
UNION SELECT load_date FROM raw_customer
UNION SELECT load_date FROM raw_supplier
UNION SELECT load_date FROM raw_part
UNION SELECT load_date FROM raw_partsupp
UNION SELECT load_date FROM raw_orders
UNION SELECT load_date FROM raw_lineitem
