-- uses: typed_permits
SELECT raw.row_id, nullif(COLUMNS(raw.* EXCLUDE (row_id)), ''), typed.filing_date AS filed
FROM building_permits AS raw
JOIN typed_permits AS typed ON typed.row_id = raw.row_id
WHERE raw.permit_type IN ('NB', 'A1') AND typed.filing_date >= DATE '2015-01-01'
