-- let raw_partsupp = loaded_partsupp
SELECT * EXCLUDE (is_unfit) FROM judged_partsupp
QUALIFY NOT bool_or(is_unfit) OVER (ORDER BY load_date)
