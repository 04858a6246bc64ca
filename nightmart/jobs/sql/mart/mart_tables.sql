SELECT unnest([
    'fact', 'dim_nation', 'dim_orders', 'dim_customer', 'dim_supplier', 'dim_lineitem', 'dim_part'
]) AS table_name
