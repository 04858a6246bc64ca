-- Every RAW value with its column's declaration and with what each cleaning rule would make of it.
SELECT
    *,
    trim(raw_value, CASE kind WHEN 'quoted' THEN '"' WHEN 'padded' THEN '" ' ELSE '" .' END) AS text,
    CASE WHEN regexp_full_match(raw_value, ' *[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+) *')
        THEN TRY_CAST(translate(raw_value, ',', '.') AS DOUBLE)
    END AS number
FROM raw_values
JOIN declared_columns USING (column_name)
LEFT JOIN short_dates ON spelling = raw_value
