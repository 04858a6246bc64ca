SELECT * EXCLUDE (is_unfit) FROM judged_orders WHERE NOT is_unfit
