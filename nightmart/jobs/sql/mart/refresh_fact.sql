-- let nights = fact_nights
SELECT * EXCLUDE (night) FROM fact_writes
