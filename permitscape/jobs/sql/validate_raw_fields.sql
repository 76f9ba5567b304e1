-- uses: typed_permits, typed_lots, typed_stations, typed_sales
WITH kinds(table_name, kind, columns) AS (VALUES
    ('building_permits', 'whole', ['bin__', 'block', 'lot', 'community_board']),
    ('building_permits', 'date', ['filing_date', 'issuance_date']),
    ('tax_lots', 'whole', ['bbl', 'block', 'lot', 'cd', 'landuse']),
    ('tax_lots', 'number',
        ['lotarea', 'bldgarea', 'numfloors', 'yearbuilt', 'assesstot', 'latitude', 'longitude']),
    ('subway_stations', 'number', ['gtfs_latitude', 'gtfs_longitude']),
    ('property_sales', 'whole',
        ['block', 'lot', 'residential_units', 'commercial_units', 'total_units']),
    ('property_sales', 'number',
        ['land_square_feet', 'gross_square_feet', 'year_built', 'sale_price']),
    ('property_sales', 'date', ['sale_date'])
),
records(table_name, is_raw, record) AS (
    SELECT 'building_permits', true, to_json(t) FROM building_permits AS t
    UNION ALL SELECT 'tax_lots', true, to_json(t) FROM tax_lots AS t
    UNION ALL SELECT 'subway_stations', true, to_json(t) FROM subway_stations AS t
    UNION ALL SELECT 'property_sales', true, to_json(t) FROM property_sales AS t
    UNION ALL SELECT 'building_permits', false, to_json(t)
        FROM (SELECT *, bin AS bin__ FROM typed_permits) AS t
    UNION ALL SELECT 'tax_lots', false, to_json(t)
        FROM (SELECT * REPLACE (landuse_code AS landuse) FROM typed_lots) AS t
    UNION ALL SELECT 'subway_stations', false, to_json(t) FROM typed_stations AS t
    UNION ALL SELECT 'property_sales', false, to_json(t) FROM typed_sales AS t
)
SELECT
    table_name, column_name, kind,
    count(*) FILTER (is_raw AND coalesce(record ->> column_name, '') = '') AS n_missing,
    count(record ->> column_name) FILTER (NOT is_raw) AS n_valid,
    count(*) FILTER (is_raw) - n_missing - n_valid AS n_invalid
FROM (SELECT table_name, kind, unnest(columns) AS column_name FROM kinds)
LEFT JOIN records USING (table_name)
GROUP BY table_name, column_name, kind
