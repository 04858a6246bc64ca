SELECT file_name, load_date, line_no, regexp_replace(line_text, '\r$', '') AS line
FROM (SELECT * FROM staged_lines UNION ALL SELECT * FROM staged_lookup_lines)
