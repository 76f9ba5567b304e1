-- uses: planar_lots
WITH lots AS (SELECT DISTINCT ON (bbl) bbl, is_vacant, x_ft, y_ft FROM planar_lots ORDER BY row_id),
pairs AS NOT MATERIALIZED (
    SELECT l.bbl, s.bbl AS vacant_bbl,
        sqrt((s.x_ft - l.x_ft) ** 2 + (s.y_ft - l.y_ft) ** 2) * 0.3048 AS metres
    FROM lots AS l, lots AS s
    WHERE s.is_vacant = 1 AND s.bbl != l.bbl
)
SELECT bbl, min(vacant_bbl) AS vacant_bbl, metres AS dist_to_vacant_m
FROM lots
LEFT JOIN (
    FROM pairs JOIN (SELECT bbl, min(metres) AS metres FROM pairs GROUP BY bbl) USING (bbl, metres)
) USING (bbl)
GROUP BY bbl, metres
