-- uses: typed_stations
SELECT stop_name AS name, line, borough, gtfs_latitude AS latitude, gtfs_longitude AS longitude
FROM typed_stations
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
