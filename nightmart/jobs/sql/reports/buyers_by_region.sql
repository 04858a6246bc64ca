WITH placed AS (SELECT * FROM build_fact LEFT JOIN build_dim_nation USING (n_nationkey))
SELECT 'nation' AS level, r_name, n_nationkey, n_name, count(DISTINCT c_custkey) AS customer_number
FROM placed GROUP BY ALL
UNION ALL SELECT 'region', r_name, NULL, NULL, count(DISTINCT c_custkey) FROM placed GROUP BY r_name
UNION ALL SELECT 'all', NULL, NULL, NULL, count(DISTINCT c_custkey) FROM placed
