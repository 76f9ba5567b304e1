-- uses: page_records
SELECT * EXCLUDE (fetched_at) FROM page_records
