-- uses: typed_sales
SELECT
    row_number() OVER (
        ORDER BY sold DESC NULLS LAST, borough, neighborhood, building_class_category,
            tax_class_at_present, block, lot, zip_code, residential_units, commercial_units,
            total_units, land_square_feet, gross_square_feet, year_built, sale_price, sale_date
    ) AS row_rank,
    * EXCLUDE (sold)
FROM (
    SELECT sold, nullif(COLUMNS(* EXCLUDE (sold)), '')
    FROM (SELECT sale_date AS sold, unnest(raw) FROM typed_sales)
)
QUALIFY row_rank <= 250000
