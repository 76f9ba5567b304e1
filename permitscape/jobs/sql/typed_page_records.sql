-- uses: borough_spellings, page_records
SELECT
    fetched_at, page_id, record_no,
    coalesce(name, nullif(borough, '')) AS borough,
    try_cast(regexp_extract(
        COLUMNS(['bin', 'block', 'lot', 'community_board']),
        '^[[:space:]]*([0-9]+)(\.0*)?[[:space:]]*$', 1) AS BIGINT),
    list_filter([try_cast(regexp_extract(
        COLUMNS(['filing_date', 'issuance_date']),
        '^[[:space:]]*([0-9]{4}-[0-9]{2}-[0-9]{2})([T ]|[[:space:]]*$)', 1) AS DATE)],
        lambda day: year(day) BETWEEN 1678 AND 2261)[1],
    nullif(COLUMNS(['permit_type', 'permit_subtype', 'job_type']), '')
FROM (SELECT * RENAME (bin__ AS bin) FROM page_records)
LEFT JOIN borough_spellings
    ON spelling = upper(regexp_replace(borough, '^[[:space:]]+|[[:space:]]+$', '', 'g'))
