-- uses: clean_permits
SELECT last_day(month) AS month_end, count(permit_type) AS n_permits
FROM (
    SELECT unnest(generate_series(
        date_trunc('month', min(filing_date)), max(filing_date), INTERVAL 1 MONTH)) AS month
    FROM clean_permits
)
LEFT JOIN clean_permits ON date_trunc('month', filing_date) = month
GROUP BY month
