-- Every RAW customer row with its CORE values, and whether any of them is unfit.
SELECT * EXCLUDE (delivered), (
    length(c_name) > 25
    OR length(c_address) > 40
    OR length(c_phone) > 15
    OR (c_acctbal IS NULL AND delivered.c_acctbal IS NOT NULL)
    OR length(c_mktsegment) > 10
    OR length(c_comment) > 117
) IS TRUE AS is_unfit
FROM (
    SELECT delivered, * REPLACE (
        regexp_replace(c_name, '^"+|"+$', '', 'g') AS c_name,
        regexp_replace(c_address, '^"+|"+$', '', 'g') AS c_address,
        regexp_replace(c_phone, '^[" ]+|[" ]+$', '', 'g') AS c_phone,
        TRY_CAST(translate(regexp_extract(c_acctbal, '^ *([+-]?[0-9.,]+) *$', 1), ',', '.') AS DOUBLE)
            AS c_acctbal,
        regexp_replace(c_mktsegment, '^[" ]+|[" ]+$', '', 'g') AS c_mktsegment,
        regexp_replace(c_comment, '^[" .]+|[" .]+$', '', 'g') AS c_comment
    )
    FROM raw_customer AS delivered
)
