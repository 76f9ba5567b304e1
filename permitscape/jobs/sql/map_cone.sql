SELECT e, ln(m[1] / m[2]) / ln(t[1] / t[2]) AS n, 6378137 * m[1] / (n * t[1] ** n) AS af,
    af * t[3] ** n AS rho0
FROM (
    SELECT
        e,
        [cos(p) / sqrt(1 - (e * sin(p)) ** 2) FOR p IN parallels] AS m,
        [tan(pi() / 4 - p / 2) / ((1 - e * sin(p)) / (1 + e * sin(p))) ** (e / 2)
            FOR p IN parallels] AS t
    FROM (
        SELECT
            sqrt(2 / 298.257222101 - 1 / 298.257222101 ** 2) AS e,
            [radians(41 + 2 / 60), radians(40 + 40 / 60), radians(40 + 10 / 60)] AS parallels
    )
)
