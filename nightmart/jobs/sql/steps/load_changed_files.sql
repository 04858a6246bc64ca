SELECT load_date, rows_added FROM load_staged_files WHERE file_name = 'h_partsupp.dsv' AND rows_added > 0
