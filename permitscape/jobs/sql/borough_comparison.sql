-- uses: build_panel
SELECT
    metric,
    borough,
    avg(value) AS mean_value,
    row_number() OVER (PARTITION BY metric ORDER BY avg(value)::FLOAT DESC, borough)::INT
        AS row_rank
FROM build_panel
UNPIVOT INCLUDE NULLS (
    value FOR metric IN (total_permits, pct_vacant, avg_assessed_value, pct_within_800m_subway)
)
GROUP BY metric, borough
