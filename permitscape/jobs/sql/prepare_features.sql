-- uses: build_panel
SELECT
    borough, community_board, year AS permit_year, feature,
    coalesce(value, median(value) OVER (PARTITION BY feature), 0) AS feature_value,
    feature NOT IN ('total_permits', 'new_buildings', 'major_alterations', 'permits_3yr_avg')
        AS no_leakage,
    high_development
FROM (SELECT *, permit_year AS year FROM build_panel)
UNPIVOT INCLUDE NULLS (
    value FOR feature IN (COLUMNS(* EXCLUDE (borough, community_board, year, high_development)))
)
UNION ALL
SELECT
    borough, community_board, permit_year, 'borough_' || name, (borough = name)::DOUBLE, true,
    high_development
FROM build_panel, (SELECT DISTINCT borough AS name FROM build_panel)
