-- The lines that the lateness model scores.
SELECT l_orderkey, l_linenumber, l_receiptdate > l_commitdate AS is_late
FROM core_lineitem
WHERE l_shipdate IS NOT NULL AND l_commitdate IS NOT NULL AND load_date = (SELECT max(load_date) FROM raw_lineitem)
