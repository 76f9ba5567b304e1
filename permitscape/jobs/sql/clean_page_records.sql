-- uses: typed_page_records
SELECT
    * EXCLUDE (fetched_at),
    year(filing_date)::INT AS permit_year,
    month(filing_date)::INT AS permit_month,
    (CASE WHEN issuance_date < filing_date THEN 0 ELSE issuance_date - filing_date END)::INT
        AS approval_lag_days,
    coalesce(permit_type = 'NB', false)::INT AS is_new_building
FROM typed_page_records
WHERE borough IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY bin, filing_date, permit_type ORDER BY fetched_at, page_id, record_no
) = 1
