-- uses: clean_sales
SELECT
    borough,
    sale_year,
    count(*) AS num_sales,
    median(sale_price) AS median_sale_price,
    median(sale_price) / 1000000 AS median_millions
FROM clean_sales
GROUP BY ALL
