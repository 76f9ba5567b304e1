-- uses: build_panel
SELECT
    CASE value.kind WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
        ELSE lower(value.kind) END AS data_type,
    (SELECT count(*) FROM build_panel) AS n_rows,
    count(DISTINCT name) AS n_columns,
    count(*) FILTER (value.missing) AS n_nulls
FROM (UNPIVOT (
    SELECT {kind: typeof(COLUMNS(*)), missing: COLUMNS(*) IS NULL} FROM build_panel
) ON COLUMNS(*))
GROUP BY value.kind
