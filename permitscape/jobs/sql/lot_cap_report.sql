-- uses: uncapped_lots
SELECT
    column_name,
    count(value) AS n_values,
    threshold,
    count(*) FILTER (value > threshold) AS n_capped,
    max(value) AS max_before
FROM (
    SELECT *, quantile_cont(value, 0.99) OVER (PARTITION BY column_name) AS threshold
    FROM uncapped_lots
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (assesstot, value_per_sqft, bldgarea, far_proxy)
    )
)
GROUP BY column_name, threshold
