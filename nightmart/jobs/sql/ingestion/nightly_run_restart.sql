-- let fact_nights = sound_nights
-- let nights = sound_nights
-- let core_region = ingest_region
-- let core_nation = ingest_nation
-- let core_customer = ingest_customer
-- let core_supplier = ingest_supplier
-- let core_part = ingest_part
-- let core_partsupp = ingest_partsupp
-- let core_orders = ingest_orders
-- let core_lineitem = ingest_lineitem
SELECT * FROM dashboard_view
