SELECT
    TRY(fields[1]::DECIMAL(38, 0)::BIGINT) AS p_partkey,
    fields[2] AS p_name,
    fields[3] AS p_mfgr,
    fields[4] AS p_brand,
    fields[5] AS p_type,
    TRY(fields[6]::DECIMAL(38, 0)::BIGINT) AS p_size,
    fields[7] AS p_container,
    TRY(fields[8]::DECIMAL(38, 0)::BIGINT) AS p_retailprice,
    fields[9] AS p_comment,
    load_date
FROM loaded_lines
WHERE file_name = 'h_part.dsv'
