-- The line dimension as it would be built afresh on each night.
SELECT
    night,
    l_orderkey,
    l_linenumber,
    core_partsupp.* EXCLUDE (ps_partkey, ps_suppkey, load_date),
    core_lineitem.* EXCLUDE (l_orderkey, l_partkey, l_suppkey, l_linenumber, load_date)
FROM nights
JOIN core_lineitem ON core_lineitem.load_date <= night
LEFT JOIN core_partsupp ON ps_partkey = l_partkey AND ps_suppkey = l_suppkey AND core_partsupp.load_date <= night
