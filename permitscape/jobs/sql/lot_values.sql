-- uses: transit_proximity
SELECT row_id, borough, block, lot, column_name, value::DOUBLE AS value
FROM transit_proximity
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    lotarea, bldgarea, numfloors, building_age, is_vacant, assesstot, value_per_sqft, far_proxy,
    dist_to_subway_m, within_800m_subway
))
