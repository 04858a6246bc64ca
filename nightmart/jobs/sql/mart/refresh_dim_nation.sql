SELECT * EXCLUDE (night) FROM dim_nation_by_night
QUALIFY night = min(night) OVER (PARTITION BY n_nationkey)
