-- uses: screened_sales, borough_spellings
SELECT
    (SELECT min(name) FROM borough_spellings WHERE code = trunc(borough)) AS borough,
    neighborhood, building_class_category, tax_class_at_present, block, lot, zip_code,
    residential_units, commercial_units, total_units, land_square_feet, gross_square_feet,
    year_built, sale_price, sale_date,
    year(sale_date)::INT AS sale_year,
    quarter(sale_date)::INT AS sale_quarter,
    CASE WHEN gross_square_feet > 0 THEN sale_price / gross_square_feet END AS price_per_sqft
FROM screened_sales
WHERE placed
