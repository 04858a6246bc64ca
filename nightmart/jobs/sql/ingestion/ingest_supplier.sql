-- let raw_supplier = loaded_supplier
SELECT * EXCLUDE (is_unfit) FROM judged_supplier
QUALIFY NOT bool_or(is_unfit) OVER (ORDER BY load_date)
