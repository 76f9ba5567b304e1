-- uses: clean_lots, map_cone
SELECT
    place.*,
    (300000 + rho * sin(theta)) * 3937 / 1200 AS x_ft,
    (rho0 - rho * cos(theta)) * 3937 / 1200 AS y_ft
FROM clean_lots AS place, map_cone, LATERAL (
    SELECT
        af * pow(tan(pi() / 4 - radians(latitude) / 2) / pow(
            (1 - e * sin(radians(latitude))) / (1 + e * sin(radians(latitude))), e / 2), n) AS rho,
        n * radians(longitude + 74) AS theta
)
