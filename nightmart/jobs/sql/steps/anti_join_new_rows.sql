-- let nights = last_two_fact_nights
SELECT * EXCLUDE (night) FROM fact_writes WHERE night = (SELECT max(night) FROM nights)
