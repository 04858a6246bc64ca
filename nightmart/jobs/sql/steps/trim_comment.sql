SELECT column_name, raw_value, count(*) AS occurrences, text AS clean_value
FROM read_values
WHERE kind = 'comment'
GROUP BY ALL
