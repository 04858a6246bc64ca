SELECT * FROM build_dim_lineitem
