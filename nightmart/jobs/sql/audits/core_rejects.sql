SELECT table_name, column_name, load_date, raw_value, CASE
    WHEN kind = 'number' AND number IS NULL THEN 'bad_number'
    WHEN kind = 'date' AND day IS NULL THEN 'bad_date'
    WHEN length(text) > core_width THEN 'too_long'
END AS reason, count(*) AS occurrences
FROM read_values
WHERE raw_value IS NOT NULL AND reason IS NOT NULL
GROUP BY ALL
