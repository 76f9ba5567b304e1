-- uses: clean_permits
SELECT permit_year, permit_type, count(*) AS n_permits
FROM clean_permits
WHERE permit_year IS NOT NULL AND permit_type IS NOT NULL
GROUP BY ALL
