WITH so_far AS (
    SELECT months.*, c_custkey, min(seen.order_month) AS first_month, max(seen.order_month) AS last_month
    FROM (SELECT DISTINCT n_nationkey, order_month FROM buyer_months) AS months
    JOIN buyer_months AS seen
        ON seen.n_nationkey IS NOT DISTINCT FROM months.n_nationkey AND seen.order_month <= months.order_month
    GROUP BY ALL
)
SELECT
    n_nationkey,
    order_month,
    count(*) FILTER (last_month = order_month) AS buyers,
    count(*) FILTER (first_month = order_month) AS new_buyers,
    count(*) AS buyers_to_date
FROM so_far
GROUP BY ALL
