SELECT
    TRY(fields[1]::DECIMAL(38, 0)::BIGINT) AS c_custkey,
    fields[2] AS c_name,
    fields[3] AS c_address,
    TRY(fields[4]::DECIMAL(38, 0)::BIGINT) AS c_nationkey,
    fields[5] AS c_phone,
    fields[6] AS c_acctbal,
    fields[7] AS c_mktsegment,
    fields[8] AS c_comment,
    load_date
FROM loaded_lines
WHERE file_name = 'h_customer.dsv'
