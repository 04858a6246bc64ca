-- let raw_lineitem = loaded_lineitem
SELECT * EXCLUDE (is_unfit) FROM judged_lineitem
QUALIFY NOT bool_or(is_unfit) OVER (ORDER BY load_date)
