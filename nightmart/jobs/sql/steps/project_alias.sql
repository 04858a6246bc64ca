SELECT * FROM core_customer
