-- Everything before the last night, taken as one night, and the last night.
SELECT unnest([max(load_date) - 1, max(load_date)]) AS night FROM keyed_rows
