-- What the customer clusters are learned from.
SELECT
    o_custkey,
    count(*) AS order_count,
    sum(o_totalprice) AS spend,
    (max(max(o_orderdate)) OVER () - max(o_orderdate))::INTEGER AS idle_days
FROM (
    SELECT DISTINCT o_orderkey, o_custkey, o_totalprice, o_orderdate
    FROM core_orders
    WHERE o_totalprice > 0 AND o_orderdate <= load_date
)
GROUP BY o_custkey
