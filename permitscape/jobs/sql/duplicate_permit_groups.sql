-- uses: typed_permits
SELECT
    min(row_id) AS kept_row_id,
    bin, filing_date, permit_type,
    count(*) AS n_rows,
    count(DISTINCT issuance_date) AS n_issuance_dates,
    count(DISTINCT community_board) AS n_districts
FROM typed_permits
WHERE borough IS NOT NULL
GROUP BY ALL
HAVING n_rows > 1
