-- uses: transit_proximity, distance_bands
SELECT borough, block, lot, band AS site_band
FROM (SELECT DISTINCT ON (borough, block, lot) * FROM transit_proximity ORDER BY row_id)
JOIN distance_bands ON dist_to_subway_m > above AND dist_to_subway_m <= up_to
