-- uses: typed_lots
SELECT
    row_id, bbl, borough, block, lot, cd, zonedist1, landuse, lotarea, bldgarea, numfloors,
    yearbuilt, assesstot, latitude, longitude,
    CASE WHEN landuse_code BETWEEN 1 AND 11 THEN [
        'One/Two Family', 'Multi-Family Walkup', 'Multi-Family Elevator',
        'Mixed Residential/Commercial', 'Commercial/Office', 'Industrial', 'Transportation',
        'Public Facilities', 'Open Space', 'Parking', 'Vacant Land'
    ][landuse_code] ELSE 'Other' END AS landuse_desc,
    coalesce(landuse_code = 11, false)::INT AS is_vacant,
    greatest(2025 - yearbuilt, 0) AS building_age,
    assesstot / lotarea AS value_per_sqft,
    bldgarea / lotarea AS far_proxy
FROM typed_lots
WHERE yearbuilt > 1800 AND lotarea > 0 AND bbl IS NOT NULL
    AND latitude BETWEEN 40.4 AND 41.0 AND longitude BETWEEN -74.3 AND -73.6
