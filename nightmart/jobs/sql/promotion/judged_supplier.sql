-- Every RAW supplier row with its CORE values, and whether any of them is unfit.
SELECT * EXCLUDE (delivered), (
    length(s_name) > 25
    OR length(s_address) > 40
    OR length(s_phone) > 15
    OR (s_acctbal IS NULL AND delivered.s_acctbal IS NOT NULL)
    OR length(s_comment) > 101
) IS TRUE AS is_unfit
FROM (
    SELECT delivered, * REPLACE (
        regexp_replace(s_name, '^[" ]+|[" ]+$', '', 'g') AS s_name,
        regexp_replace(s_address, '^[" ]+|[" ]+$', '', 'g') AS s_address,
        regexp_replace(s_phone, '^[" ]+|[" ]+$', '', 'g') AS s_phone,
        TRY_CAST(translate(regexp_extract(s_acctbal, '^ *([+-]?[0-9.,]+) *$', 1), ',', '.') AS DOUBLE)
            AS s_acctbal,
        regexp_replace(s_comment, '^[" .]+|[" .]+$', '', 'g') AS s_comment
    )
    FROM raw_supplier AS delivered
)
