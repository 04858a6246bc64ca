SELECT * EXCLUDE (night) FROM dim_nation_by_night WHERE night = (SELECT max(night) FROM nights)
