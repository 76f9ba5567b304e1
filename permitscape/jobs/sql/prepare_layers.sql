-- uses: build_panel, panel_cells
SELECT
    count(*) AS n_rows,
    24 AS n_columns,
    count(*) FILTER (high_development = 1) AS high_rows,
    count(*) FILTER (high_development = 0) AS low_rows,
    min(permit_year) AS first_year,
    max(permit_year) AS last_year,
    coalesce(string_agg(DISTINCT borough, '|' ORDER BY borough), '') AS boroughs,
    (SELECT count(*) FROM panel_cells WHERE stage = 'finished' AND value IS NULL) AS remaining_nulls
FROM build_panel
