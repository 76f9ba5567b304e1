-- uses: district_labels
SELECT
    borough, community_board::BIGINT AS community_board, permit_year, total_permits, threshold,
    permit_growth_yoy, permits_3yr_avg
FROM district_labels
WHERE high_development = 1
