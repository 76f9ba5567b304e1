-- uses: planar_lot_updates, planar_stations
SELECT
    update_id,
    bbl,
    min(sqrt((s.x_ft - l.x_ft) ** 2 + (s.y_ft - l.y_ft) ** 2) * 0.3048) AS dist_to_subway_m,
    coalesce(dist_to_subway_m <= 800, false)::INT AS within_800m_subway
FROM planar_lot_updates AS l
LEFT JOIN planar_stations AS s ON true
GROUP BY update_id, bbl
