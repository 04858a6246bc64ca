SELECT
    TRY(fields[1]::DECIMAL(38, 0)::BIGINT) AS s_suppkey,
    fields[2] AS s_name,
    fields[3] AS s_address,
    TRY(fields[4]::DECIMAL(38, 0)::BIGINT) AS s_nationkey,
    fields[5] AS s_phone,
    fields[6] AS s_acctbal,
    fields[7] AS s_comment,
    load_date
FROM loaded_lines
WHERE file_name = 'h_supplier.dsv'
