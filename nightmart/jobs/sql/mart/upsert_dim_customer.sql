SELECT * EXCLUDE (c_nationkey, load_date) FROM core_customer
QUALIFY 1 = row_number() OVER (
    PARTITION BY c_custkey
    ORDER BY load_date DESC, c_name DESC NULLS LAST, c_address DESC NULLS LAST, c_phone DESC NULLS LAST,
        c_acctbal DESC NULLS LAST, c_mktsegment DESC NULLS LAST, c_comment DESC NULLS LAST
)
