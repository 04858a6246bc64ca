WITH delivered AS (
    SELECT 'raw_customer' AS table_name, c_custkey AS key_1, NULL::BIGINT AS key_2, load_date, to_json(t) AS cells
    FROM raw_customer t
    UNION ALL SELECT 'raw_supplier', s_suppkey, NULL, load_date, to_json(t) FROM raw_supplier t
    UNION ALL SELECT 'raw_partsupp', ps_partkey, ps_suppkey, load_date, to_json(t) FROM raw_partsupp t
    UNION ALL SELECT 'raw_orders', o_orderkey, NULL, load_date, to_json(t) FROM raw_orders t
    UNION ALL SELECT 'raw_lineitem', l_orderkey, l_linenumber, load_date, to_json(t) FROM raw_lineitem t
), cells AS (
    SELECT *, cells ->> column_name AS raw_value
    FROM (SELECT *, unnest(json_keys(cells)) AS column_name FROM delivered)
), unfit AS (
    SELECT *, trim(raw_value, '" ') AS bare
    FROM cells JOIN core_rejects USING (table_name, column_name, load_date, raw_value)
), repaired AS (
    SELECT
        *,
        CASE
            WHEN reason <> 'bad_number' THEN NULL
            WHEN bare SIMILAR TO '[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+)' THEN replace(bare, ',', '.')::DOUBLE
            WHEN bare SIMILAR TO '([0-9]+[.,]?[0-9]*|[.,][0-9]+)-' THEN -translate(bare, ',-', '.')::DOUBLE
            WHEN bare SIMILAR TO '[+-]?[0-9]{1,3}([. ][0-9]{3})+,[0-9]+' THEN translate(bare, ',. ', '.')::DOUBLE
        END AS number_value,
        if(reason = 'bad_date', coalesce(short.day, iso.day), NULL) AS date_value
    FROM unfit
    LEFT JOIN short_dates short ON short.spelling = bare
    LEFT JOIN short_dates iso ON strftime(iso.day, '%Y-%m-%d') = bare
)
SELECT
    table_name, key_1, key_2, load_date, column_name, raw_value, number_value, date_value,
    bool_and(number_value IS NOT NULL OR date_value IS NOT NULL) OVER (PARTITION BY cells) AS recovered
FROM repaired
