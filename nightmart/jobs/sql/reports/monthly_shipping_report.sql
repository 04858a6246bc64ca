SELECT
    date_trunc('month', l_shipdate)::DATE AS ship_month,
    l_shipmode,
    count(*) AS row_count,
    sum(l_extendedprice * (1 - l_discount)) AS revenue,
    sum(l_quantity * ps_supplycost) AS supply_cost,
    count(*) - count(ps_supplycost) AS uncosted_rows,
    count(*) FILTER (l_receiptdate > l_commitdate) AS late_rows
FROM build_dim_lineitem
GROUP BY ALL
