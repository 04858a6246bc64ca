WITH checks AS (
    SELECT file_name, load_date, line_no, place, column_name, fields[place] AS field, CASE
        WHEN len(fields) <> count(*) OVER (PARTITION BY file_name, load_date, line_no) THEN 'field_count'
        WHEN field IS NULL THEN if(is_required, 'missing', NULL)
        WHEN kind <> 'integer' THEN if(length(field) > raw_width, 'too_long', NULL)
        WHEN NOT regexp_full_match(field, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN 'bad_integer'
        WHEN TRY(field::DECIMAL(38, 0)::BIGINT) IS NULL THEN 'bad_integer'
    END AS fault
    FROM split_lines JOIN declared_columns USING (file_name)
)
SELECT
    file_name, load_date, line_no,
    if(fault = 'field_count', NULL, column_name) AS column_name,
    fault AS reason
FROM checks
WHERE fault IS NOT NULL
QUALIFY place = min(place) OVER (PARTITION BY file_name, load_date, line_no)
