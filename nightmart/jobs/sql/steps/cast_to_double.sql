SELECT column_name, raw_value, count(*) AS occurrences, number AS clean_value
FROM read_values
WHERE kind = 'number'
GROUP BY ALL
