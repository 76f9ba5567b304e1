-- uses: map_cone
WITH typed AS (SELECT DISTINCT
    update_id,
    try_cast(regexp_extract(
        COLUMNS(['bbl']),
        '^[[:space:]]*([0-9]+)(\.0*)?[[:space:]]*$', 1) AS BIGINT),
    nullif(nullif(try_cast(regexp_extract(
        COLUMNS(['lotarea', 'yearbuilt', 'latitude', 'longitude']),
        '^[[:space:]]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[[:space:]]*$', 1)
        AS DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE)
FROM lot_updates)
SELECT
    place.*,
    (300000 + rho * sin(theta)) * 3937 / 1200 AS x_ft,
    (rho0 - rho * cos(theta)) * 3937 / 1200 AS y_ft
FROM (
    SELECT * FROM typed WHERE yearbuilt > 1800 AND lotarea > 0 AND bbl IS NOT NULL
    AND latitude BETWEEN 40.4 AND 41.0 AND longitude BETWEEN -74.3 AND -73.6
) AS place, map_cone, LATERAL (
    SELECT
        af * pow(tan(pi() / 4 - radians(latitude) / 2) / pow(
            (1 - e * sin(radians(latitude))) / (1 + e * sin(radians(latitude))), e / 2), n) AS rho,
        n * radians(longitude + 74) AS theta
)
