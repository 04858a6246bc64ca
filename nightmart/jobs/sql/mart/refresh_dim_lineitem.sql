SELECT * EXCLUDE (night) FROM dim_lineitem_by_night
QUALIFY night = min(night) OVER (PARTITION BY l_orderkey)
