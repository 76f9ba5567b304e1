-- uses: clean_permits
SELECT borough, permit_year, count(*) AS n_permits
FROM clean_permits
WHERE permit_year IS NOT NULL
GROUP BY ALL
