-- let raw_customer = loaded_customer
SELECT * EXCLUDE (is_unfit) FROM judged_customer
QUALIFY NOT bool_or(is_unfit) OVER (ORDER BY load_date)
