-- uses: clean_permits
SELECT last_day(filing_date) AS month_end, permit_type, count(*) AS n_permits
FROM clean_permits
WHERE filing_date IS NOT NULL AND permit_type IS NOT NULL
GROUP BY ALL
