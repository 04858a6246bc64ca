-- Stored rows have no change id, so they stay only where no usable change outranks them.
-- let raw_orders = orders_and_inserts
WITH candidates AS (
    SELECT *, false AS is_delete FROM core_orders
    UNION ALL BY NAME
    SELECT o_orderkey, change_id, true AS is_delete FROM order_changes WHERE change_action = 'DELETE'
)
SELECT * EXCLUDE (load_date, change_id, is_delete) FROM candidates
QUALIFY change_id IS NOT DISTINCT FROM max(change_id) OVER (PARTITION BY o_orderkey) AND NOT is_delete
