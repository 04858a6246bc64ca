SELECT * EXCLUDE (is_unfit) FROM judged_part WHERE NOT is_unfit
