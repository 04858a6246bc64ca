SELECT * EXCLUDE (is_unfit) FROM judged_customer WHERE NOT is_unfit
