-- let raw_supplier = loaded_supplier
SELECT * FROM core_supplier
