-- The layout of each landing file: its fields in order, with their RAW and CORE widths.
SELECT * FROM (VALUES
    ('h_region.csv', 1, 'r_regionkey', 'integer', false, NULL, NULL),
    ('h_region.csv', 2, 'r_name', 'padded', false, 50, 25),
    ('h_region.csv', 3, 'r_comment', 'comment', false, 152, 152),
    ('h_nation.dsv', 1, 'n_nationkey', 'integer', true, NULL, NULL),
    ('h_nation.dsv', 2, 'n_name', 'padded', false, 27, 27),
    ('h_nation.dsv', 3, 'n_regionkey', 'integer', false, NULL, NULL),
    ('h_nation.dsv', 4, 'n_comment', 'comment', false, 155, 155),
    ('h_customer.dsv', 1, 'c_custkey', 'integer', true, NULL, NULL),
    ('h_customer.dsv', 2, 'c_name', 'quoted', false, 27, 25),
    ('h_customer.dsv', 3, 'c_address', 'quoted', false, 42, 40),
    ('h_customer.dsv', 4, 'c_nationkey', 'integer', false, NULL, NULL),
    ('h_customer.dsv', 5, 'c_phone', 'padded', false, 17, 15),
    ('h_customer.dsv', 6, 'c_acctbal', 'number', false, 20, NULL),
    ('h_customer.dsv', 7, 'c_mktsegment', 'padded', false, 12, 10),
    ('h_customer.dsv', 8, 'c_comment', 'comment', false, 119, 117),
    ('h_supplier.dsv', 1, 's_suppkey', 'integer', true, NULL, NULL),
    ('h_supplier.dsv', 2, 's_name', 'padded', false, 50, 25),
    ('h_supplier.dsv', 3, 's_address', 'padded', false, 100, 40),
    ('h_supplier.dsv', 4, 's_nationkey', 'integer', false, NULL, NULL),
    ('h_supplier.dsv', 5, 's_phone', 'padded', false, 50, 15),
    ('h_supplier.dsv', 6, 's_acctbal', 'number', false, 50, NULL),
    ('h_supplier.dsv', 7, 's_comment', 'comment', false, 200, 101),
    ('h_part.dsv', 1, 'p_partkey', 'integer', true, NULL, NULL),
    ('h_part.dsv', 2, 'p_name', 'quoted', false, 57, 55),
    ('h_part.dsv', 3, 'p_mfgr', 'padded', false, 27, 25),
    ('h_part.dsv', 4, 'p_brand', 'padded', false, 12, 10),
    ('h_part.dsv', 5, 'p_type', 'quoted', false, 27, 25),
    ('h_part.dsv', 6, 'p_size', 'integer', false, NULL, NULL),
    ('h_part.dsv', 7, 'p_container', 'padded', false, 12, 10),
    ('h_part.dsv', 8, 'p_retailprice', 'integer', false, NULL, NULL),
    ('h_part.dsv', 9, 'p_comment', 'comment', false, 25, 23),
    ('h_partsupp.dsv', 1, 'ps_partkey', 'integer', true, NULL, NULL),
    ('h_partsupp.dsv', 2, 'ps_suppkey', 'integer', true, NULL, NULL),
    ('h_partsupp.dsv', 3, 'ps_availqty', 'integer', false, NULL, NULL),
    ('h_partsupp.dsv', 4, 'ps_supplycost', 'number', true, 10, NULL),
    ('h_partsupp.dsv', 5, 'ps_comment', 'comment', false, 201, 199),
    ('h_order.dsv', 1, 'o_orderkey', 'integer', true, NULL, NULL),
    ('h_order.dsv', 2, 'o_custkey', 'integer', true, NULL, NULL),
    ('h_order.dsv', 3, 'o_orderstatus', 'quoted', false, 3, 1),
    ('h_order.dsv', 4, 'o_totalprice', 'number', false, 20, NULL),
    ('h_order.dsv', 5, 'o_orderdate', 'date', false, 20, NULL),
    ('h_order.dsv', 6, 'o_orderpriority', 'padded', false, 17, 15),
    ('h_order.dsv', 7, 'o_clerk', 'padded', false, 17, 15),
    ('h_order.dsv', 8, 'o_shippriority', 'integer', false, NULL, NULL),
    ('h_order.dsv', 9, 'o_comment', 'comment', false, 81, 79),
    ('h_lineitem.dsv', 1, 'l_orderkey', 'integer', true, NULL, NULL),
    ('h_lineitem.dsv', 2, 'l_partkey', 'integer', true, NULL, NULL),
    ('h_lineitem.dsv', 3, 'l_suppkey', 'integer', true, NULL, NULL),
    ('h_lineitem.dsv', 4, 'l_linenumber', 'integer', true, NULL, NULL),
    ('h_lineitem.dsv', 5, 'l_quantity', 'integer', true, NULL, NULL),
    ('h_lineitem.dsv', 6, 'l_extendedprice', 'number', true, 50, NULL),
    ('h_lineitem.dsv', 7, 'l_discount', 'number', true, 50, NULL),
    ('h_lineitem.dsv', 8, 'l_tax', 'number', true, 50, NULL),
    ('h_lineitem.dsv', 9, 'l_returnflag', 'quoted', false, 3, 1),
    ('h_lineitem.dsv', 10, 'l_linestatus', 'quoted', false, 3, 1),
    ('h_lineitem.dsv', 11, 'l_shipdate', 'date', false, 10, NULL),
    ('h_lineitem.dsv', 12, 'l_commitdate', 'date', false, 10, NULL),
    ('h_lineitem.dsv', 13, 'l_receiptdate', 'date', false, 10, NULL),
    ('h_lineitem.dsv', 14, 'l_shipinstruct', 'padded', false, 27, 25),
    ('h_lineitem.dsv', 15, 'l_shipmode', 'padded', false, 12, 10),
    ('h_lineitem.dsv', 16, 'l_comment', 'comment', false, 46, 44)
) AS layout(file_name, place, column_name, kind, is_required, raw_width, core_width)
