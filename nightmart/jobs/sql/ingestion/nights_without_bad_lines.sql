SELECT DISTINCT load_date AS night
FROM archived_lines
WHERE load_date NOT IN (SELECT load_date FROM load_staged_files WHERE status = 'rejected')
