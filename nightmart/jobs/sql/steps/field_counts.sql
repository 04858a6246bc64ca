SELECT
    file_name,
    load_date,
    if(file_name LIKE '%.csv', ',', '|') AS delimiter,
    len(fields)::INTEGER AS field_count,
    count(*) AS line_count
FROM split_lines
GROUP BY ALL
