-- uses: aggregate_sales
SELECT
    *,
    arg_max(borough_median_price, sale_year) OVER years AS latest_price,
    arg_max(borough_price_appreciation, sale_year) OVER years AS latest_appreciation,
    arg_max(borough_num_sales, sale_year) OVER years AS latest_num_sales
FROM (
    SELECT
        borough,
        sale_year,
        median(median_sale_price) AS borough_median_price,
        avg(price_appreciation_yoy) AS borough_price_appreciation,
        sum(num_sales)::BIGINT AS borough_num_sales
    FROM aggregate_sales
    GROUP BY ALL
)
WINDOW years AS (PARTITION BY borough)
