WITH totals AS (
    SELECT n_nationkey, p_brand, count(DISTINCT c_custkey) AS customer_number
    FROM build_fact JOIN dim_part ON p_partkey = l_partkey
    WHERE n_nationkey IS NOT NULL AND p_brand IS NOT NULL
    GROUP BY ALL
)
SELECT
    n_nationkey,
    (row_number() OVER (PARTITION BY n_nationkey ORDER BY customer_number DESC, p_brand))::INTEGER AS position,
    p_brand,
    customer_number
FROM totals
QUALIFY position <= 5
