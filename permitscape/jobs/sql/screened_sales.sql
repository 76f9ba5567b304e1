-- uses: typed_sales
SELECT
    *,
    sale_price > 1 AS at_market,
    at_market AND sale_price <= ceiling AS trimmed,
    trimmed AND neighborhood IS NOT NULL AND sale_date IS NOT NULL AS complete,
    complete AND trunc(borough) BETWEEN 1 AND 5 AS placed
FROM typed_sales, (
    SELECT quantile_cont(sale_price, 0.99) AS ceiling FROM typed_sales WHERE sale_price > 1
)
