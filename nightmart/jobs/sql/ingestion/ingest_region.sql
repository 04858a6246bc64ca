-- let raw_region = loaded_region
SELECT * EXCLUDE (is_unfit) FROM judged_region
QUALIFY NOT bool_or(is_unfit) OVER (ORDER BY load_date)
