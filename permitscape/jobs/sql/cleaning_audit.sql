-- uses: clean_permits, uncapped_lots, clean_stations, screened_sales
WITH funnels(table_name, rules, counts) AS (
    SELECT 'building_permits', ['borough', 'duplicates'],
        [count(*), count(borough), (SELECT count(*) FROM clean_permits)]
    FROM typed_permits
    UNION ALL
    SELECT 'tax_lots', ['year_built', 'lot_area', 'required', 'bounding_box'], [
        count(*),
        count(*) FILTER (yearbuilt > 1800),
        count(*) FILTER (yearbuilt > 1800 AND lotarea > 0),
        count(latitude + longitude + bbl) FILTER (yearbuilt > 1800 AND lotarea > 0),
        (SELECT count(*) FROM uncapped_lots)]
    FROM typed_lots
    UNION ALL
    SELECT 'subway_stations', ['coordinates'], [count(*), (SELECT count(*) FROM clean_stations)]
    FROM subway_stations
    UNION ALL
    SELECT 'property_sales', ['market_price', 'top_percent', 'required', 'borough'], [
        count(*), count(*) FILTER (at_market), count(*) FILTER (trimmed),
        count(*) FILTER (complete), count(*) FILTER (placed)]
    FROM screened_sales
)
SELECT
    table_name,
    step::INT AS rule_no,
    rules[step] AS rule_name,
    counts[step] AS rows_before,
    counts[step + 1] AS rows_after,
    rows_before - rows_after AS rows_dropped,
    coalesce(100 * rows_dropped / nullif(rows_before, 0), 0) AS pct_dropped
FROM (SELECT *, generate_subscripts(rules, 1) AS step FROM funnels)
