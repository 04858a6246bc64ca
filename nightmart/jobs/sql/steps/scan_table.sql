SELECT * FROM loaded_customer
