-- uses: build_panel, borough_spellings
SELECT
    'distance' AS chart, borough, community_board, permit_year, borough AS series,
    avg_dist_to_subway_m AS x, total_permits AS y
FROM build_panel
WHERE x IS NOT NULL AND borough IN (SELECT name FROM borough_spellings)
UNION ALL
SELECT
    'appreciation', borough, community_board, permit_year,
    if(high_development = 1, 'High Development', 'Low Development'),
    borough_price_appreciation, total_permits
FROM build_panel
WHERE borough_price_appreciation IS NOT NULL
