-- uses: transit_proximity, district_labels
SELECT
    lots.borough,
    community_board,
    row_number() OVER (PARTITION BY lots.borough, cd ORDER BY lotarea DESC, bbl)::INT AS row_rank,
    bbl, lotarea, dist_to_subway_m
FROM (SELECT DISTINCT ON (bbl) * FROM transit_proximity ORDER BY row_id) AS lots
JOIN (
    SELECT DISTINCT ON (borough, community_board) * FROM district_labels ORDER BY permit_year DESC
) AS latest ON latest.borough = lots.borough AND community_board::BIGINT = cd
WHERE high_development = 1 AND is_vacant = 1 AND within_800m_subway = 1
QUALIFY row_rank <= 10
