-- let raw_nation = loaded_nation
SELECT * EXCLUDE (is_unfit) FROM judged_nation
QUALIFY NOT bool_or(is_unfit) OVER (ORDER BY load_date)
