WITH winners AS (
    SELECT *, struct_pack(*COLUMNS(* EXCLUDE (load_date))) AS content FROM core_customer
    QUALIFY 1 = row_number() OVER (
        PARTITION BY c_custkey, load_date
        ORDER BY c_name DESC NULLS LAST, c_address DESC NULLS LAST, c_nationkey DESC NULLS LAST,
            c_phone DESC NULLS LAST, c_acctbal DESC NULLS LAST, c_mktsegment DESC NULLS LAST,
            c_comment DESC NULLS LAST
    )
), versions AS (
    SELECT * FROM winners
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY c_custkey ORDER BY load_date)
)
SELECT
    * EXCLUDE (content, load_date),
    load_date AS valid_from,
    lead(load_date) OVER (PARTITION BY c_custkey ORDER BY load_date) AS valid_to
FROM versions
