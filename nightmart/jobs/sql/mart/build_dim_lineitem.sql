SELECT * EXCLUDE (night) FROM dim_lineitem_by_night WHERE night = (SELECT max(night) FROM nights)
