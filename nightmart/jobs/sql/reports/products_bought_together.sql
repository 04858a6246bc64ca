WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY l_partkey) AS own_orders
    FROM (SELECT DISTINCT l_orderkey, l_partkey FROM core_lineitem)
)
SELECT
    a.l_partkey AS partkey_a,
    b.l_partkey AS partkey_b,
    count(*) AS order_number,
    count(*) * (SELECT count(DISTINCT l_orderkey) FROM contents) / (a.own_orders * b.own_orders) AS lift
FROM contents AS a JOIN contents AS b ON a.l_orderkey = b.l_orderkey AND a.l_partkey < b.l_partkey
GROUP BY partkey_a, partkey_b, a.own_orders, b.own_orders
HAVING order_number >= 2
