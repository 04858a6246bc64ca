SELECT unnest([max(night) - 1, max(night)]) AS night FROM fact_nights
