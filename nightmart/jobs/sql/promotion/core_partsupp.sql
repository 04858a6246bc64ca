SELECT * EXCLUDE (is_unfit) FROM judged_partsupp WHERE NOT is_unfit
