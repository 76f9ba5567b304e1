-- uses: block_activity, block_lot_profile
SELECT
    * REPLACE (coalesce(num_lots, 0) AS num_lots),
    (total_permits >= quantile_cont(total_permits, 0.75) OVER (PARTITION BY permit_year))::INT
        AS high_development
FROM block_activity
LEFT JOIN block_lot_profile USING (borough, block)
