-- let raw_orders = loaded_orders
SELECT * FROM core_orders
