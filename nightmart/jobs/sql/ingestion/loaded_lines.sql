SELECT file_name, load_date, fields
FROM split_lines JOIN load_staged_files USING (file_name, load_date)
WHERE status = 'loaded'
