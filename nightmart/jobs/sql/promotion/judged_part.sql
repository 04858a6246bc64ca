-- Every RAW part row with its CORE values, and whether any of them is unfit.
SELECT *, (
    length(p_name) > 55
    OR length(p_mfgr) > 25
    OR length(p_brand) > 10
    OR length(p_type) > 25
    OR length(p_container) > 10
    OR length(p_comment) > 23
) IS TRUE AS is_unfit
FROM (
    SELECT * REPLACE (
        regexp_replace(p_name, '^"+|"+$', '', 'g') AS p_name,
        regexp_replace(p_mfgr, '^[" ]+|[" ]+$', '', 'g') AS p_mfgr,
        regexp_replace(p_brand, '^[" ]+|[" ]+$', '', 'g') AS p_brand,
        regexp_replace(p_type, '^"+|"+$', '', 'g') AS p_type,
        regexp_replace(p_container, '^[" ]+|[" ]+$', '', 'g') AS p_container,
        regexp_replace(p_comment, '^[" .]+|[" .]+$', '', 'g') AS p_comment
    )
    FROM raw_part
)
