-- Every RAW partsupp row with its CORE values, and whether any of them is unfit.
SELECT * EXCLUDE (delivered), (
    (ps_supplycost IS NULL AND delivered.ps_supplycost IS NOT NULL)
    OR length(ps_comment) > 199
) IS TRUE AS is_unfit
FROM (
    SELECT delivered, * REPLACE (
        TRY_CAST(translate(regexp_extract(ps_supplycost, '^ *([+-]?[0-9.,]+) *$', 1), ',', '.') AS DOUBLE)
            AS ps_supplycost,
        regexp_replace(ps_comment, '^[" .]+|[" .]+$', '', 'g') AS ps_comment
    )
    FROM raw_partsupp AS delivered
)
