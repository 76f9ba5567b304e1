-- uses: clean_permits, site_bands
SELECT
    permit_year,
    coalesce(site_band, 'unknown') AS band,
    count(*) AS n_permits,
    sum(is_new_building)::BIGINT AS new_buildings,
    avg(approval_lag_days) AS avg_approval_lag
FROM clean_permits
LEFT JOIN site_bands USING (borough, block, lot)
WHERE permit_year IS NOT NULL
GROUP BY ALL
