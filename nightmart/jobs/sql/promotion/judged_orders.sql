-- Every RAW orders row with its CORE values, and whether any of them is unfit.
SELECT * EXCLUDE (delivered), (
    length(o_orderstatus) > 1
    OR (o_totalprice IS NULL AND delivered.o_totalprice IS NOT NULL)
    OR (o_orderdate IS NULL AND delivered.o_orderdate IS NOT NULL)
    OR length(o_orderpriority) > 15
    OR length(o_clerk) > 15
    OR length(o_comment) > 79
) IS TRUE AS is_unfit
FROM (
    SELECT delivered, * REPLACE (
        regexp_replace(o_orderstatus, '^"+|"+$', '', 'g') AS o_orderstatus,
        TRY_CAST(translate(regexp_extract(o_totalprice, '^ *([+-]?[0-9.,]+) *$', 1), ',', '.') AS DOUBLE)
            AS o_totalprice,
        (SELECT day FROM short_dates WHERE spelling = o_orderdate) AS o_orderdate,
        regexp_replace(o_orderpriority, '^[" ]+|[" ]+$', '', 'g') AS o_orderpriority,
        regexp_replace(o_clerk, '^[" ]+|[" ]+$', '', 'g') AS o_clerk,
        regexp_replace(o_comment, '^[" .]+|[" .]+$', '', 'g') AS o_comment
    )
    FROM raw_orders AS delivered
)
