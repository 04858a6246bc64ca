WITH totals AS (
    SELECT n_nationkey, c_custkey, round(sum(worth), 4) AS revenue
    FROM (SELECT DISTINCT l_orderkey, n_nationkey, c_custkey FROM build_fact) JOIN sales USING (l_orderkey)
    WHERE n_nationkey IS NOT NULL
    GROUP BY ALL
)
SELECT
    n_nationkey,
    (row_number() OVER (PARTITION BY n_nationkey ORDER BY revenue DESC, c_custkey))::INTEGER AS position,
    c_custkey,
    revenue
FROM totals
QUALIFY position <= 10
