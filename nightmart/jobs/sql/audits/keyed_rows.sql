-- Every RAW row with its key, and a number that it shares with the rows that are equal once cleaned.
SELECT 'raw_region' AS table_name, r_regionkey AS key_1, NULL::BIGINT AS key_2, load_date, is_unfit,
    dense_rank() OVER (ORDER BY row(*COLUMNS(* EXCLUDE (load_date)))) AS version
FROM judged_region
UNION ALL
SELECT 'raw_nation' AS table_name, n_nationkey AS key_1, NULL::BIGINT AS key_2, load_date, is_unfit,
    dense_rank() OVER (ORDER BY row(*COLUMNS(* EXCLUDE (load_date)))) AS version
FROM judged_nation
UNION ALL
SELECT 'raw_customer' AS table_name, c_custkey AS key_1, NULL::BIGINT AS key_2, load_date, is_unfit,
    dense_rank() OVER (ORDER BY row(*COLUMNS(* EXCLUDE (load_date)))) AS version
FROM judged_customer
UNION ALL
SELECT 'raw_supplier' AS table_name, s_suppkey AS key_1, NULL::BIGINT AS key_2, load_date, is_unfit,
    dense_rank() OVER (ORDER BY row(*COLUMNS(* EXCLUDE (load_date)))) AS version
FROM judged_supplier
UNION ALL
SELECT 'raw_part' AS table_name, p_partkey AS key_1, NULL::BIGINT AS key_2, load_date, is_unfit,
    dense_rank() OVER (ORDER BY row(*COLUMNS(* EXCLUDE (load_date)))) AS version
FROM judged_part
UNION ALL
SELECT 'raw_partsupp' AS table_name, ps_partkey AS key_1, ps_suppkey AS key_2, load_date, is_unfit,
    dense_rank() OVER (ORDER BY row(*COLUMNS(* EXCLUDE (load_date)))) AS version
FROM judged_partsupp
UNION ALL
SELECT 'raw_orders' AS table_name, o_orderkey AS key_1, NULL::BIGINT AS key_2, load_date, is_unfit,
    dense_rank() OVER (ORDER BY row(*COLUMNS(* EXCLUDE (load_date)))) AS version
FROM judged_orders
UNION ALL
SELECT 'raw_lineitem' AS table_name, l_orderkey AS key_1, l_linenumber AS key_2, load_date, is_unfit,
    dense_rank() OVER (ORDER BY row(*COLUMNS(* EXCLUDE (load_date)))) AS version
FROM judged_lineitem
