-- uses: borough_spellings, typed_sales
SELECT table_name, coalesce(borough, '') AS raw_value, count(*) AS n_rows
FROM (
    SELECT * FROM (
        SELECT 'building_permits' AS table_name, borough FROM building_permits
        UNION ALL
        SELECT 'tax_lots', borough FROM tax_lots
    )
    ANTI JOIN borough_spellings
        ON spelling = upper(regexp_replace(borough, '^[[:space:]]+|[[:space:]]+$', '', 'g'))
    UNION ALL
    SELECT 'property_sales', raw.borough FROM typed_sales
    WHERE (trunc(borough) BETWEEN 1 AND 5) IS NOT TRUE
)
GROUP BY ALL
