SELECT customer_number, n_name FROM sort_desc
