-- The nights with no rejected file and no feed that an unfit row blocks.
-- let raw_region = loaded_region
-- let raw_nation = loaded_nation
-- let raw_customer = loaded_customer
-- let raw_supplier = loaded_supplier
-- let raw_part = loaded_part
-- let raw_partsupp = loaded_partsupp
-- let raw_orders = loaded_orders
-- let raw_lineitem = loaded_lineitem
WITH unfit AS (
    SELECT load_date FROM judged_region WHERE is_unfit
    UNION ALL SELECT load_date FROM judged_nation WHERE is_unfit
    UNION ALL SELECT load_date FROM judged_customer WHERE is_unfit
    UNION ALL SELECT load_date FROM judged_supplier WHERE is_unfit
    UNION ALL SELECT load_date FROM judged_part WHERE is_unfit
    UNION ALL SELECT load_date FROM judged_partsupp WHERE is_unfit
    UNION ALL SELECT load_date FROM judged_orders WHERE is_unfit
    UNION ALL SELECT load_date FROM judged_lineitem WHERE is_unfit
)
SELECT night FROM nights_without_bad_lines WHERE night < ALL (SELECT load_date FROM unfit)
