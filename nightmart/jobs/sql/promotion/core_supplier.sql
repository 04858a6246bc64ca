SELECT * EXCLUDE (is_unfit) FROM judged_supplier WHERE NOT is_unfit
