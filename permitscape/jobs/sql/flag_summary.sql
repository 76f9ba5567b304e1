-- uses: transit_proximity, district_labels
SELECT flag, count(*) AS n_rows, sum(value)::BIGINT AS n_flagged, avg(value) AS share
FROM (
    SELECT 'is_vacant' AS flag, is_vacant AS value FROM transit_proximity
    UNION ALL SELECT 'within_800m_subway', within_800m_subway FROM transit_proximity
    UNION ALL SELECT 'high_development', high_development FROM district_labels
)
GROUP BY flag
