-- uses: lot_values, clean_permits
SELECT
    column_name AS feature,
    count(value) FILTER (positive) AS n_positive,
    count(value) FILTER (NOT positive) AS n_negative,
    (sum(mid_rank) FILTER (positive AND value IS NOT NULL) - n_positive * (n_positive + 1) / 2)
        / nullif(n_positive * n_negative, 0) AS roc_auc
FROM (
    SELECT
        column_name,
        value,
        rank() OVER (PARTITION BY column_name ORDER BY value NULLS LAST)
            + (count(*) OVER (PARTITION BY column_name, value) - 1) / 2 AS mid_rank,
        EXISTS (
            FROM clean_permits AS p
            WHERE is_new_building = 1 AND p.borough = l.borough AND p.block = l.block
                AND p.lot = l.lot
        ) AS positive
    FROM lot_values AS l
)
GROUP BY column_name
