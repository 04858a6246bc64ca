-- let raw_orders = inserted_orders
SELECT * FROM core_orders
