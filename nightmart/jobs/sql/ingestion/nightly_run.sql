-- let nights = sound_nights
-- let core_region = ingest_region
-- let core_nation = ingest_nation
-- let core_customer = ingest_customer
-- let core_supplier = ingest_supplier
-- let core_part = ingest_part
-- let core_partsupp = ingest_partsupp
-- let core_orders = ingest_orders
-- let core_lineitem = ingest_lineitem
WITH calendar AS (
    SELECT load_date, unnest((SELECT list(table_name) FROM mart_tables)) AS table_name
    FROM (SELECT DISTINCT load_date FROM archived_lines)
)
SELECT
    calendar.load_date,
    calendar.table_name,
    CASE
        WHEN latest.load_date IS DISTINCT FROM calendar.load_date THEN 'failed'
        WHEN latest.load_date = (SELECT min(night) FROM nights) THEN 'built'
        ELSE 'refreshed'
    END AS status,
    if(latest.load_date = calendar.load_date, latest.rows_written, 0) AS rows_written,
    coalesce(latest.row_count, 0) AS row_count
FROM calendar
ASOF LEFT JOIN refresh_mart AS latest
    ON latest.table_name = calendar.table_name AND latest.load_date <= calendar.load_date
