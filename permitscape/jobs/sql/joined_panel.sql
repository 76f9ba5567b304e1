-- uses: district_labels, district_lot_profile, borough_sales
SELECT
    labels.* EXCLUDE (threshold, high_development),
    profile.* EXCLUDE (borough, community_board) REPLACE (num_lots::DOUBLE AS num_lots),
    coalesce(same.borough_median_price, latest.latest_price) AS borough_median_price,
    coalesce(same.borough_price_appreciation, latest.latest_appreciation)
        AS borough_price_appreciation,
    coalesce(same.borough_num_sales, latest.latest_num_sales) AS borough_num_sales,
    high_development
FROM district_labels AS labels
LEFT JOIN district_lot_profile AS profile USING (borough, community_board)
LEFT JOIN borough_sales AS same ON same.borough = labels.borough AND same.sale_year = permit_year
LEFT JOIN (SELECT DISTINCT ON (borough) * FROM borough_sales) AS latest
    ON latest.borough = labels.borough
