-- The nation dimension as it would be built afresh on each night.
SELECT night, n_nationkey, n_name, n_comment, n_regionkey, core_region.* EXCLUDE (r_regionkey, load_date)
FROM nights
JOIN core_nation ON core_nation.load_date <= night
LEFT JOIN core_region ON r_regionkey = n_regionkey AND core_region.load_date <= night
