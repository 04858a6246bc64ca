WITH lines AS (
    SELECT l_orderkey, l_linenumber, l_shipdate, l_commitdate, l_receiptdate, min(o_orderdate) AS first_day
    FROM core_lineitem JOIN core_orders ON o_orderkey = l_orderkey
    GROUP BY ALL
), open_lines AS (
    SELECT *, unnest(generate_series(
        first_day, least(l_receiptdate - 1, (SELECT max(load_date) FROM raw_lineitem)), INTERVAL 1 DAY
    ))::DATE AS snapshot_date
    FROM lines
)
SELECT
    snapshot_date,
    count(DISTINCT l_orderkey) AS open_orders,
    count(*) FILTER (l_shipdate IS NULL OR l_shipdate > snapshot_date) AS waiting_lines,
    count(*) FILTER (l_shipdate <= snapshot_date) AS in_transit_lines,
    count(*) FILTER (l_commitdate < snapshot_date) AS overdue_lines
FROM open_lines
GROUP BY ALL
