SELECT column_name, raw_value, count(*) AS occurrences, day AS clean_value
FROM read_values
WHERE kind = 'date'
GROUP BY ALL
