SELECT * EXCLUDE (is_unfit) FROM judged_region WHERE NOT is_unfit
