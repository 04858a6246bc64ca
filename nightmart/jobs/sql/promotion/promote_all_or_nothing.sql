WITH loads AS (
    SELECT *, bool_or(unfit_rows > 0) OVER (PARTITION BY table_name ORDER BY load_date) AS is_blocked
    FROM reconcile_layers
)
SELECT
    table_name,
    load_date,
    if(is_blocked, 'blocked', 'promoted') AS status,
    (sum(if(is_blocked, 0, raw_rows)) OVER so_far)::BIGINT AS core_rows,
    (sum(if(is_blocked, raw_rows, 0)) OVER so_far)::BIGINT AS pending_rows
FROM loads
WINDOW so_far AS (PARTITION BY table_name ORDER BY load_date)
