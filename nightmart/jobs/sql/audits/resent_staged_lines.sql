WITH marked AS (
    SELECT *, line_no <> 1 AS is_data, EXISTS (
        SELECT 1 FROM archived_lines AS earlier
        WHERE earlier.file_name = this.file_name AND earlier.line = this.line
            AND earlier.line_no <> 1 AND earlier.load_date < this.load_date
    ) AS is_known
    FROM archived_lines AS this
)
SELECT
    file_name,
    load_date,
    count(*) FILTER (is_data) AS data_lines,
    count(*) FILTER (is_data AND is_known) AS seen_before,
    count(DISTINCT line) FILTER (is_data AND NOT is_known) AS new_distinct,
    count(*) FILTER (is_data AND NOT is_known) - new_distinct AS new_repeats
FROM marked
GROUP BY file_name, load_date
