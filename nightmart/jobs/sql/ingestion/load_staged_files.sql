WITH files AS (
    SELECT
        file_name,
        load_date,
        count(*) FILTER (line_no <> 1) AS data_lines,
        count(reason) AS bad_lines,
        sha256(string_agg(line, chr(10) ORDER BY line)) AS content
    FROM archived_lines LEFT JOIN staged_line_errors USING (file_name, load_date, line_no)
    WHERE file_name IN (SELECT file_name FROM declared_columns)
    GROUP BY file_name, load_date
), outcomes AS (
    SELECT *, CASE
        WHEN bad_lines > 0 THEN 'rejected'
        WHEN load_date > min(load_date) OVER (PARTITION BY file_name, content, bad_lines) THEN 'unchanged'
        ELSE 'loaded'
    END AS status
    FROM files
)
SELECT
    file_name, load_date, status, data_lines, bad_lines,
    if(status = 'loaded', data_lines, 0) AS rows_added,
    (sum(rows_added) OVER (PARTITION BY file_name ORDER BY load_date))::BIGINT AS raw_rows
FROM outcomes
