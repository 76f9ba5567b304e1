-- uses: build_panel
SELECT
    within_800m_subway,
    if(within_800m_subway = 1, 'Within 800m (TOD Zone)', 'Outside 800m (Non-TOD)') AS label,
    count(*) AS n_rows,
    sum(high_development)::BIGINT AS n_high,
    100 * n_high / n_rows AS pct_high
FROM (
    SELECT *, coalesce(pct_within_800m_subway > 0.5, false)::INT AS within_800m_subway
    FROM build_panel
)
GROUP BY within_800m_subway
