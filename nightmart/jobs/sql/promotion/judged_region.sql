-- Every RAW region row with its CORE values, and whether any of them is unfit.
SELECT *, (
    length(r_name) > 25
    OR length(r_comment) > 152
) IS TRUE AS is_unfit
FROM (
    SELECT * REPLACE (
        regexp_replace(r_name, '^[" ]+|[" ]+$', '', 'g') AS r_name,
        regexp_replace(r_comment, '^[" .]+|[" .]+$', '', 'g') AS r_comment
    )
    FROM raw_region
)
