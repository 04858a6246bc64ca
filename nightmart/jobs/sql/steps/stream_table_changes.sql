SELECT *, 'INSERT' AS change_action, dense_rank() OVER (ORDER BY load_date) - 1 AS batch_number
FROM raw_supplier
