-- Every RAW nation row with its CORE values, and whether any of them is unfit.
SELECT *, (
    length(n_name) > 27
    OR length(n_comment) > 155
) IS TRUE AS is_unfit
FROM (
    SELECT * REPLACE (
        regexp_replace(n_name, '^[" ]+|[" ]+$', '', 'g') AS n_name,
        regexp_replace(n_comment, '^[" .]+|[" .]+$', '', 'g') AS n_comment
    )
    FROM raw_nation
)
