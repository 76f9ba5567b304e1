-- uses: aggregate_permits
SELECT
    * REPLACE (printf('%03d', community_board) AS community_board),
    quantile_cont(total_permits, 0.75) OVER (PARTITION BY permit_year) AS threshold,
    (total_permits >= threshold)::INT AS high_development
FROM aggregate_permits
