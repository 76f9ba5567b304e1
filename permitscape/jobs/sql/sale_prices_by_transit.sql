-- uses: clean_sales, site_bands
SELECT
    borough,
    coalesce(site_band, 'unknown') AS band,
    count(*) AS num_sales,
    median(sale_price) AS median_sale_price,
    median(price_per_sqft) AS median_price_per_sqft
FROM clean_sales
LEFT JOIN site_bands USING (borough, block, lot)
GROUP BY ALL
