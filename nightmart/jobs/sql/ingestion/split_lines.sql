-- The data lines of the feeds' files, split at every delimiter; an empty field is null.
SELECT *, [nullif(field, '') FOR field IN string_split(line, if(file_name LIKE '%.csv', ',', '|'))] AS fields
FROM archived_lines
WHERE line_no <> 1 AND file_name IN (SELECT file_name FROM declared_columns)
