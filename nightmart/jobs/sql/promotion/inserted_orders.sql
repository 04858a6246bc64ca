SELECT * EXCLUDE (change_action, is_update) FROM filter_insert_actions
