SELECT * FROM main.raw_orders UNION ALL BY NAME SELECT * FROM inserted_orders
