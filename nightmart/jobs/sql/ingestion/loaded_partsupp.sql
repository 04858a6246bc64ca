SELECT
    TRY(fields[1]::DECIMAL(38, 0)::BIGINT) AS ps_partkey,
    TRY(fields[2]::DECIMAL(38, 0)::BIGINT) AS ps_suppkey,
    TRY(fields[3]::DECIMAL(38, 0)::BIGINT) AS ps_availqty,
    fields[4] AS ps_supplycost,
    fields[5] AS ps_comment,
    load_date
FROM loaded_lines
WHERE file_name = 'h_partsupp.dsv'
