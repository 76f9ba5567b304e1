-- uses: planar_stations, planar_lots
SELECT
    s.latitude,
    s.longitude,
    n_stations,
    count(row_id) AS n_lots,
    count(*) FILTER (is_vacant = 1) AS vacant_lots,
    coalesce(sum(lotarea) FILTER (is_vacant = 1), 0) AS vacant_area,
    avg(far_proxy) AS avg_far_proxy
FROM planar_stations AS s
LEFT JOIN planar_lots AS l ON sqrt((s.x_ft - l.x_ft) ** 2 + (s.y_ft - l.y_ft) ** 2) * 0.3048 <= 800
GROUP BY ALL
