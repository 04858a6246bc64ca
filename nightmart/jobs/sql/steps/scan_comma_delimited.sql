SELECT
    load_date,
    len(fields)::INTEGER AS field_count,
    fields[1] AS r_regionkey,
    fields[2] AS r_name,
    fields[3] AS r_comment
FROM split_lines
WHERE file_name = 'h_region.csv'
