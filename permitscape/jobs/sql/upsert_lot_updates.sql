SELECT DISTINCT ON (id)
    id AS bbl,
    update_id,
    nullif(COLUMNS(* EXCLUDE (id, bbl, row_id, update_id, released_at)), '')
FROM (
    SELECT
        *,
        try_cast(regexp_extract(bbl, '^[[:space:]]*([0-9]+)(\.0*)?[[:space:]]*$', 1) AS BIGINT)
            AS id
    FROM (FROM tax_lots UNION ALL BY NAME FROM lot_updates)
)
WHERE id IS NOT NULL
ORDER BY released_at DESC NULLS LAST, update_id DESC, row_id
