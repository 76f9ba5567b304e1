WITH pages AS (
    SELECT DISTINCT page_id, fetched_at, json_extract(try_cast(body AS JSON), '$[*]') AS records
    FROM permit_pages
)
SELECT
    page_id,
    fetched_at,
    record_no::INT AS record_no,
    nullif(record ->> 'borough', '') AS borough,
    nullif(record ->> 'bin__', '') AS bin__,
    nullif(record ->> 'block', '') AS block,
    nullif(record ->> 'lot', '') AS lot,
    nullif(record ->> 'community_board', '') AS community_board,
    nullif(record ->> 'filing_date', '') AS filing_date,
    nullif(record ->> 'issuance_date', '') AS issuance_date,
    nullif(record ->> 'permit_type', '') AS permit_type,
    nullif(record ->> 'permit_subtype', '') AS permit_subtype,
    nullif(record ->> 'job_type', '') AS job_type
FROM (
    SELECT page_id, fetched_at, generate_subscripts(records, 1) AS record_no,
        unnest(records) AS record
    FROM pages
    WHERE list_bool_and([json_type(item) = 'OBJECT' FOR item IN records])
)
