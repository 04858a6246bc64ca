-- Unfit rows block nothing, so only a rejected file keeps a night from refreshing the mart.
-- let fact_nights = nights_without_bad_lines
-- let nights = nights_without_bad_lines
-- let raw_region = loaded_region
-- let raw_nation = loaded_nation
-- let raw_customer = loaded_customer
-- let raw_orders = loaded_orders
-- let raw_lineitem = loaded_lineitem
SELECT * FROM dashboard_view
