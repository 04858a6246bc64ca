SELECT
    TRY(fields[1]::DECIMAL(38, 0)::BIGINT) AS o_orderkey,
    TRY(fields[2]::DECIMAL(38, 0)::BIGINT) AS o_custkey,
    fields[3] AS o_orderstatus,
    fields[4] AS o_totalprice,
    fields[5] AS o_orderdate,
    fields[6] AS o_orderpriority,
    fields[7] AS o_clerk,
    TRY(fields[8]::DECIMAL(38, 0)::BIGINT) AS o_shippriority,
    fields[9] AS o_comment,
    load_date
FROM loaded_lines
WHERE file_name = 'h_order.dsv'
