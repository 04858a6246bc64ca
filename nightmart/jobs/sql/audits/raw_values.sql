-- Every value of every RAW table, as text.
SELECT 'raw_region' AS table_name, *
FROM (SELECT load_date, COLUMNS(* EXCLUDE (load_date))::VARCHAR FROM raw_region)
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (load_date))))
UNION ALL
SELECT 'raw_nation' AS table_name, *
FROM (SELECT load_date, COLUMNS(* EXCLUDE (load_date))::VARCHAR FROM raw_nation)
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (load_date))))
UNION ALL
SELECT 'raw_customer' AS table_name, *
FROM (SELECT load_date, COLUMNS(* EXCLUDE (load_date))::VARCHAR FROM raw_customer)
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (load_date))))
UNION ALL
SELECT 'raw_supplier' AS table_name, *
FROM (SELECT load_date, COLUMNS(* EXCLUDE (load_date))::VARCHAR FROM raw_supplier)
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (load_date))))
UNION ALL
SELECT 'raw_part' AS table_name, *
FROM (SELECT load_date, COLUMNS(* EXCLUDE (load_date))::VARCHAR FROM raw_part)
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (load_date))))
UNION ALL
SELECT 'raw_partsupp' AS table_name, *
FROM (SELECT load_date, COLUMNS(* EXCLUDE (load_date))::VARCHAR FROM raw_partsupp)
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (load_date))))
UNION ALL
SELECT 'raw_orders' AS table_name, *
FROM (SELECT load_date, COLUMNS(* EXCLUDE (load_date))::VARCHAR FROM raw_orders)
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (load_date))))
UNION ALL
SELECT 'raw_lineitem' AS table_name, *
FROM (SELECT load_date, COLUMNS(* EXCLUDE (load_date))::VARCHAR FROM raw_lineitem)
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (load_date))))
