SELECT * EXCLUDE (is_unfit) FROM judged_lineitem WHERE NOT is_unfit
