SELECT * FROM loaded_lineitem
