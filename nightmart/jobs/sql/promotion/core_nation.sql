SELECT * EXCLUDE (is_unfit) FROM judged_nation WHERE NOT is_unfit
