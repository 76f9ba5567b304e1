-- uses: wanted_permits
SELECT
    table_name,
    count(fields) AS n_rows,
    n_columns,
    coalesce(sum(len([text FOR text IN fields IF text != ''])), 0)::BIGINT AS n_values,
    coalesce(sum(list_sum([length(text) FOR text IN fields])), 0)::BIGINT AS n_chars
FROM (VALUES
    ('building_permits', 10), ('tax_lots', 14), ('subway_stations', 5), ('property_sales', 15)
) AS sources(table_name, n_columns)
LEFT JOIN (
    SELECT 'building_permits' AS table_name, [*COLUMNS(* EXCLUDE (row_id, filed))] AS fields
    FROM wanted_permits
    UNION ALL SELECT 'tax_lots', [*COLUMNS(* EXCLUDE (row_id))] FROM tax_lots
    UNION ALL SELECT 'subway_stations', [*COLUMNS(*)] FROM subway_stations
    UNION ALL SELECT 'property_sales', [*COLUMNS(*)] FROM property_sales
) USING (table_name)
GROUP BY table_name, n_columns
