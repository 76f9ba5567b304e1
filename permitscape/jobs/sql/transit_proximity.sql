-- uses: planar_lots, planar_stations
SELECT
    clean_lots.*,
    dist_to_subway_m,
    coalesce(dist_to_subway_m <= 800, false)::INT AS within_800m_subway
FROM clean_lots
JOIN (
    SELECT bbl, min(sqrt((s.x_ft - l.x_ft) ** 2 + (s.y_ft - l.y_ft) ** 2) * 0.3048)
        AS dist_to_subway_m
    FROM (SELECT DISTINCT ON (bbl) * FROM planar_lots ORDER BY row_id) AS l
    LEFT JOIN planar_stations AS s ON true
    GROUP BY bbl
) USING (bbl)
