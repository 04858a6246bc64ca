SELECT column_name, raw_value, count(*) AS occurrences, translate(raw_value, ',', '.') AS clean_value
FROM read_values
WHERE kind = 'number'
GROUP BY ALL
