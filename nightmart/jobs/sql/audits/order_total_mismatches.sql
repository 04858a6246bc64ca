SELECT
    o_orderkey,
    o_totalprice,
    count(l_orderkey) AS line_count,
    coalesce(sum(l_extendedprice * (1 - l_discount) * (1 + l_tax)), 0) AS lines_total
FROM (SELECT DISTINCT o_orderkey, o_totalprice FROM core_orders)
LEFT JOIN (SELECT DISTINCT l_orderkey, l_linenumber, l_extendedprice, l_discount, l_tax FROM core_lineitem)
    ON l_orderkey = o_orderkey
GROUP BY ALL
HAVING abs(o_totalprice - lines_total) > 1
