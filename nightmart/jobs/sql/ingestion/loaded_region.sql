SELECT
    TRY(fields[1]::DECIMAL(38, 0)::BIGINT) AS r_regionkey,
    fields[2] AS r_name,
    fields[3] AS r_comment,
    load_date
FROM loaded_lines
WHERE file_name = 'h_region.csv'
