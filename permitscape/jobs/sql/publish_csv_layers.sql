-- uses: clean_permits, clean_lots, clean_stations, clean_sales, aggregate_permits, aggregate_sales, build_panel
SELECT table_name, column_name, column_no::INT AS column_no, count(*) AS n_rows,
       count(cell) AS n_values,
       coalesce(sum(CASE
           WHEN column_name LIKE '%_date' THEN abs(cell::DATE - DATE '1970-01-01')
           WHEN kind = 'VARCHAR' THEN length(cell)
           ELSE abs(cell::DOUBLE) END), 0) AS control_total
FROM (
    SELECT table_name,
           unnest(json_keys(record)) AS column_name,
           generate_subscripts(json_keys(record), 1) AS column_no,
           unnest(record ->> '$.*') AS cell,
           unnest(json_type(record, '$.*')) AS kind
    FROM (
        SELECT 'clean_permits' AS table_name, to_json(t) AS record FROM clean_permits t
        UNION ALL SELECT 'clean_lots', to_json(t) FROM clean_lots t
        UNION ALL SELECT 'clean_stations', to_json(t) FROM clean_stations t
        UNION ALL SELECT 'clean_sales', to_json(t) FROM clean_sales t
        UNION ALL SELECT 'aggregate_permits', to_json(t) FROM aggregate_permits t
        UNION ALL SELECT 'aggregate_sales', to_json(t) FROM aggregate_sales t
        UNION ALL SELECT 'build_panel', to_json(t) FROM build_panel t
    )
)
GROUP BY ALL
