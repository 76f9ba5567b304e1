-- uses: panel_cells
SELECT
    *,
    row_number() OVER (ORDER BY nulls_after DESC, nulls_before DESC, column_name)::INT AS row_rank,
    row_rank <= 10 AS is_top_ten
FROM (
    SELECT
        column_name,
        count(*) FILTER (stage = 'joined' AND value IS NULL) AS nulls_before,
        count(*) FILTER (stage = 'finished' AND value IS NULL) AS nulls_after,
        median(try_cast(value AS DOUBLE)) FILTER (
            stage = 'joined' AND column_name NOT LIKE 'borough%'
            AND column_name NOT IN ('community_board', 'permit_year', 'high_development')
        ) AS fill_value
    FROM panel_cells
    GROUP BY column_name
)
