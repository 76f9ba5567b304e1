-- uses: transit_proximity
SELECT
    borough,
    block,
    avg(lotarea) AS avg_lot_area,
    avg(bldgarea) AS avg_bldg_area,
    avg(numfloors) AS avg_floors,
    avg(building_age) AS avg_building_age,
    avg(is_vacant) AS pct_vacant,
    avg(assesstot) AS avg_assessed_value,
    avg(value_per_sqft) AS avg_value_per_sqft,
    avg(far_proxy) AS avg_far_proxy,
    avg(dist_to_subway_m) AS avg_dist_to_subway_m,
    avg(within_800m_subway) AS pct_within_800m_subway,
    count(*) AS num_lots
FROM transit_proximity
GROUP BY borough, block
