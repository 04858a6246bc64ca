WITH lines AS (
    SELECT
        l_orderkey,
        l_linenumber,
        min(min(load_date)) OVER (PARTITION BY l_orderkey) AS order_first_load,
        min(load_date) AS line_first_load
    FROM core_lineitem
    GROUP BY l_orderkey, l_linenumber
)
SELECT * FROM lines ANTI JOIN refresh_dim_lineitem USING (l_orderkey, l_linenumber)
