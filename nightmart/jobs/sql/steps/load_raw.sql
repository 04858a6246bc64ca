SELECT * FROM loaded_part
