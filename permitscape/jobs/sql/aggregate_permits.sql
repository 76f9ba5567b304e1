-- uses: clean_permits
SELECT
    borough, community_board, permit_year,
    count(permit_type) AS total_permits,
    count(*) FILTER (is_new_building = 1) AS new_buildings,
    count(*) FILTER (is_new_building = 0) AS major_alterations,
    avg(approval_lag_days) AS avg_approval_lag,
    count(permit_type) / nullif(lag(count(permit_type)) OVER years, 0) - 1 AS permit_growth_yoy,
    avg(count(permit_type)) OVER (years ROWS 2 PRECEDING) AS permits_3yr_avg
FROM clean_permits
WHERE community_board IS NOT NULL AND permit_year IS NOT NULL
GROUP BY borough, community_board, permit_year
WINDOW years AS (PARTITION BY borough, community_board ORDER BY permit_year)
