-- Every RAW lineitem row with its CORE values, and whether any of them is unfit.
SELECT * EXCLUDE (delivered), (
    (l_extendedprice IS NULL AND delivered.l_extendedprice IS NOT NULL)
    OR (l_discount IS NULL AND delivered.l_discount IS NOT NULL)
    OR (l_tax IS NULL AND delivered.l_tax IS NOT NULL)
    OR length(l_returnflag) > 1
    OR length(l_linestatus) > 1
    OR (l_shipdate IS NULL AND delivered.l_shipdate IS NOT NULL)
    OR (l_commitdate IS NULL AND delivered.l_commitdate IS NOT NULL)
    OR (l_receiptdate IS NULL AND delivered.l_receiptdate IS NOT NULL)
    OR length(l_shipinstruct) > 25
    OR length(l_shipmode) > 10
    OR length(l_comment) > 44
) IS TRUE AS is_unfit
FROM (
    SELECT delivered, * REPLACE (
        TRY_CAST(translate(regexp_extract(l_extendedprice, '^ *([+-]?[0-9.,]+) *$', 1), ',', '.') AS DOUBLE)
            AS l_extendedprice,
        TRY_CAST(translate(regexp_extract(l_discount, '^ *([+-]?[0-9.,]+) *$', 1), ',', '.') AS DOUBLE)
            AS l_discount,
        TRY_CAST(translate(regexp_extract(l_tax, '^ *([+-]?[0-9.,]+) *$', 1), ',', '.') AS DOUBLE)
            AS l_tax,
        regexp_replace(l_returnflag, '^"+|"+$', '', 'g') AS l_returnflag,
        regexp_replace(l_linestatus, '^"+|"+$', '', 'g') AS l_linestatus,
        (SELECT day FROM short_dates WHERE spelling = l_shipdate) AS l_shipdate,
        (SELECT day FROM short_dates WHERE spelling = l_commitdate) AS l_commitdate,
        (SELECT day FROM short_dates WHERE spelling = l_receiptdate) AS l_receiptdate,
        regexp_replace(l_shipinstruct, '^[" ]+|[" ]+$', '', 'g') AS l_shipinstruct,
        regexp_replace(l_shipmode, '^[" ]+|[" ]+$', '', 'g') AS l_shipmode,
        regexp_replace(l_comment, '^[" .]+|[" .]+$', '', 'g') AS l_comment
    )
    FROM raw_lineitem AS delivered
)
