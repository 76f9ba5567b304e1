-- uses: clean_permits, clean_page_records
SELECT 'table' AS origin, row_id AS origin_id, 0 AS record_no, * EXCLUDE (row_id)
FROM clean_permits
UNION ALL
SELECT 'page', * FROM clean_page_records AS fresh
ANTI JOIN clean_permits AS stored
    ON stored.bin IS NOT DISTINCT FROM fresh.bin
    AND stored.filing_date IS NOT DISTINCT FROM fresh.filing_date
    AND stored.permit_type IS NOT DISTINCT FROM fresh.permit_type
