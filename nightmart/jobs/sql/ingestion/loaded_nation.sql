SELECT
    TRY(fields[1]::DECIMAL(38, 0)::BIGINT) AS n_nationkey,
    fields[2] AS n_name,
    TRY(fields[3]::DECIMAL(38, 0)::BIGINT) AS n_regionkey,
    fields[4] AS n_comment,
    load_date
FROM loaded_lines
WHERE file_name = 'h_nation.dsv'
