SELECT l_orderkey, l_extendedprice * (1 - l_discount) AS worth
FROM (SELECT DISTINCT l_orderkey, l_linenumber, l_extendedprice, l_discount FROM core_lineitem)
