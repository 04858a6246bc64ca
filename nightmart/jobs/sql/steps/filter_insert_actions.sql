SELECT * FROM order_changes WHERE change_action = 'INSERT'
