SELECT
    nullif(COLUMNS(['stop_name', 'line', 'borough']), ''),
    nullif(nullif(try_cast(regexp_extract(
        COLUMNS(['gtfs_latitude', 'gtfs_longitude']),
        '^[[:space:]]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[[:space:]]*$', 1)
        AS DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE)
FROM subway_stations
