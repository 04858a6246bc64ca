SELECT
    TRY(fields[1]::DECIMAL(38, 0)::BIGINT) AS l_orderkey,
    TRY(fields[2]::DECIMAL(38, 0)::BIGINT) AS l_partkey,
    TRY(fields[3]::DECIMAL(38, 0)::BIGINT) AS l_suppkey,
    TRY(fields[4]::DECIMAL(38, 0)::BIGINT) AS l_linenumber,
    TRY(fields[5]::DECIMAL(38, 0)::BIGINT) AS l_quantity,
    fields[6] AS l_extendedprice,
    fields[7] AS l_discount,
    fields[8] AS l_tax,
    fields[9] AS l_returnflag,
    fields[10] AS l_linestatus,
    fields[11] AS l_shipdate,
    fields[12] AS l_commitdate,
    fields[13] AS l_receiptdate,
    fields[14] AS l_shipinstruct,
    fields[15] AS l_shipmode,
    fields[16] AS l_comment,
    load_date
FROM loaded_lines
WHERE file_name = 'h_lineitem.dsv'
