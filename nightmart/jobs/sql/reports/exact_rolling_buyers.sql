SELECT months.*, count(DISTINCT c_custkey) AS buyers
FROM (SELECT DISTINCT n_nationkey, order_month FROM buyer_months) AS months
JOIN buyer_months AS seen
    ON seen.n_nationkey IS NOT DISTINCT FROM months.n_nationkey
    AND seen.order_month BETWEEN months.order_month - INTERVAL 11 MONTH AND months.order_month
GROUP BY ALL
