SELECT DISTINCT load_date AS night FROM raw_lineitem
UNION SELECT load_date FROM raw_orders
UNION SELECT load_date FROM raw_customer
UNION SELECT load_date FROM raw_nation
