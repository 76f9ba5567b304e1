SELECT
    nullif(COLUMNS(['neighborhood', 'building_class_category', 'tax_class_at_present',
                    'zip_code']), ''),
    try_cast(regexp_extract(
        COLUMNS(['block', 'lot', 'residential_units', 'commercial_units', 'total_units']),
        '^[[:space:]]*([0-9]+)(\.0*)?[[:space:]]*$', 1) AS BIGINT),
    nullif(nullif(try_cast(regexp_extract(
        COLUMNS(['borough', 'land_square_feet', 'gross_square_feet', 'year_built', 'sale_price']),
        '^[[:space:]]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[[:space:]]*$', 1)
        AS DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE),
    list_filter([try_cast(regexp_extract(
        COLUMNS(['sale_date']),
        '^[[:space:]]*([0-9]{4}-[0-9]{2}-[0-9]{2})([T ]|[[:space:]]*$)', 1) AS DATE)],
        lambda day: year(day) BETWEEN 1678 AND 2261)[1],
    sale AS raw
FROM property_sales AS sale
