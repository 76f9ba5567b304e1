-- uses: distance_bands, build_panel
SELECT band_no, band, count(total_permits) AS n_rows, avg(total_permits) AS avg_permits
FROM distance_bands
LEFT JOIN build_panel ON avg_dist_to_subway_m > greatest(above, 0) AND avg_dist_to_subway_m <= up_to
GROUP BY ALL
