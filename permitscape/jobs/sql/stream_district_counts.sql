-- uses: clean_page_records
SELECT
    borough, community_board, permit_year,
    count(permit_type) AS total_permits,
    count(*) FILTER (is_new_building = 1) AS new_buildings,
    count(*) FILTER (is_new_building = 0) AS major_alterations,
    avg(approval_lag_days) AS avg_approval_lag
FROM clean_page_records
WHERE community_board IS NOT NULL AND permit_year IS NOT NULL
GROUP BY ALL
