-- uses: clean_permits, clean_lots, clean_stations, clean_sales
-- Each table gets one extra row of nulls, not counted, so that an empty one lists its columns.
WITH blank_row AS (SELECT NULL::VARCHAR AS borough),
cells AS (
    SELECT 'clean_permits' AS table_name, * FROM (UNPIVOT (
        SELECT {kind: typeof(COLUMNS(*)), missing: COLUMNS(*) IS NULL}
        FROM (FROM clean_permits UNION ALL BY NAME FROM blank_row)
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'clean_lots' AS table_name, * FROM (UNPIVOT (
        SELECT {kind: typeof(COLUMNS(*)), missing: COLUMNS(*) IS NULL}
        FROM (FROM clean_lots UNION ALL BY NAME FROM blank_row)
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'clean_stations' AS table_name, * FROM (UNPIVOT (
        SELECT {kind: typeof(COLUMNS(*)), missing: COLUMNS(*) IS NULL}
        FROM (FROM clean_stations UNION ALL BY NAME FROM blank_row)
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'clean_sales' AS table_name, * FROM (UNPIVOT (
        SELECT {kind: typeof(COLUMNS(*)), missing: COLUMNS(*) IS NULL}
        FROM (FROM clean_sales UNION ALL BY NAME FROM blank_row)
    ) ON COLUMNS(*))
)
SELECT
    table_name,
    name AS column_name,
    CASE min(value.kind) WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
        ELSE lower(min(value.kind)) END AS data_type,
    count(*) - 1 AS n_rows,
    count(*) OVER (PARTITION BY table_name)::INT AS n_columns,
    count(*) FILTER (value.missing) - 1 AS n_nulls
FROM cells
GROUP BY table_name, name
