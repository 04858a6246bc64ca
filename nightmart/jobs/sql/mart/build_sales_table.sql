-- Of a line's possible parents, those known by its night come first, the nearest in time first, the greatest first.
WITH lines AS (
    SELECT * FROM core_lineitem t
    QUALIFY row_number() OVER (
        PARTITION BY l_orderkey, l_linenumber
        ORDER BY (load_date, l_partkey, l_suppkey, l_quantity, l_extendedprice, l_discount) DESC
    ) = 1
), with_order AS (
    SELECT l.*, o_orderdate, o_custkey FROM lines l LEFT JOIN core_orders p ON o_orderkey = l_orderkey
    QUALIFY row_number() OVER (
        PARTITION BY l_orderkey, l_linenumber
        ORDER BY p.load_date > l.load_date, abs(p.load_date - l.load_date),
            o_custkey DESC, o_orderstatus DESC, o_totalprice DESC, o_orderdate DESC
    ) = 1
), with_customer AS (
    SELECT l.*, c_nationkey, c_mktsegment FROM with_order l LEFT JOIN core_customer p ON c_custkey = o_custkey
    QUALIFY row_number() OVER (
        PARTITION BY l_orderkey, l_linenumber
        ORDER BY p.load_date > l.load_date, abs(p.load_date - l.load_date),
            c_name DESC, c_address DESC, c_nationkey DESC, c_phone DESC, c_acctbal DESC, c_mktsegment DESC
    ) = 1
), with_product AS (
    SELECT l.*, p_brand FROM with_customer l LEFT JOIN core_part p ON p_partkey = l_partkey
    QUALIFY row_number() OVER (
        PARTITION BY l_orderkey, l_linenumber
        ORDER BY p.load_date > l.load_date, abs(p.load_date - l.load_date), p_name DESC, p_mfgr DESC, p_brand DESC
    ) = 1
)
SELECT
    l_orderkey, l_linenumber, l_partkey, l_suppkey, o_orderdate, o_custkey, c_nationkey, c_mktsegment, p_brand,
    l_quantity, l_extendedprice * (1 - l_discount) AS revenue, l_quantity * ps_supplycost AS supply_cost, l.load_date
FROM with_product l LEFT JOIN core_partsupp p ON ps_partkey = l_partkey AND ps_suppkey = l_suppkey
QUALIFY row_number() OVER (
    PARTITION BY l_orderkey, l_linenumber
    ORDER BY p.load_date > l.load_date, abs(p.load_date - l.load_date), ps_availqty DESC, ps_supplycost DESC
) = 1
