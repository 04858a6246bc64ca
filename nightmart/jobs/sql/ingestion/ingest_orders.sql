-- let raw_orders = loaded_orders
SELECT * EXCLUDE (is_unfit) FROM judged_orders
QUALIFY NOT bool_or(is_unfit) OVER (ORDER BY load_date)
