-- let raw_part = loaded_part
SELECT * EXCLUDE (is_unfit) FROM judged_part
QUALIFY NOT bool_or(is_unfit) OVER (ORDER BY load_date)
