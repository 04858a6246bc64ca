-- Every day that DD.MM.YY can name.
SELECT moment::DATE AS day, strftime(moment, '%d.%m.%y') AS spelling
FROM generate_series(DATE '1970-01-01', DATE '2069-12-31', INTERVAL 1 DAY) AS calendar(moment)
