-- uses: borough_spellings
SELECT
    row_id,
    coalesce(name, nullif(borough, '')) AS borough,
    nullif(COLUMNS(['zonedist1', 'landuse']), ''),
    try_cast(regexp_extract(
        COLUMNS(['bbl', 'block', 'lot', 'cd', 'landuse_code']),
        '^[[:space:]]*([0-9]+)(\.0*)?[[:space:]]*$', 1) AS BIGINT),
    nullif(nullif(try_cast(regexp_extract(
        COLUMNS(['lotarea', 'bldgarea', 'numfloors', 'yearbuilt', 'assesstot',
                 'latitude', 'longitude']),
        '^[[:space:]]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[[:space:]]*$', 1)
        AS DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE)
FROM (SELECT *, landuse AS landuse_code FROM tax_lots)
LEFT JOIN borough_spellings
    ON spelling = upper(regexp_replace(borough, '^[[:space:]]+|[[:space:]]+$', '', 'g'))
