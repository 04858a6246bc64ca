SELECT n_nationkey, count(DISTINCT l_orderkey) AS order_number, count(*) AS sale_count, sum(worth) AS revenue
FROM (SELECT DISTINCT l_orderkey, n_nationkey FROM build_fact) JOIN sales USING (l_orderkey)
GROUP BY ALL
