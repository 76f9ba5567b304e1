-- uses: clean_sales
SELECT
    borough, neighborhood, sale_year,
    median(sale_price) AS median_sale_price,
    median(price_per_sqft) AS median_price_per_sqft,
    count(*) AS num_sales,
    median(sale_price) / lag(median(sale_price)) OVER years - 1 AS price_appreciation_yoy
FROM clean_sales
GROUP BY borough, neighborhood, sale_year
WINDOW years AS (PARTITION BY borough, neighborhood ORDER BY sale_year)
