SELECT
    load_date,
    len(fields)::INTEGER AS field_count,
    fields[1] AS o_orderkey,
    fields[2] AS o_custkey,
    fields[3] AS o_orderstatus,
    fields[4] AS o_totalprice,
    fields[5] AS o_orderdate,
    fields[6] AS o_orderpriority,
    fields[7] AS o_clerk,
    fields[8] AS o_shippriority,
    fields[9] AS o_comment
FROM split_lines
WHERE file_name = 'h_order.dsv'
