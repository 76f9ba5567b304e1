-- uses: joined_panel
SELECT
    borough, community_board, permit_year, total_permits, new_buildings, major_alterations,
    coalesce(
        COLUMNS('^avg_|^pct_|_yoy$|_avg$|^num_lots$'),
        median(COLUMNS('^avg_|^pct_|_yoy$|_avg$|^num_lots$')) OVER ()
    ),
    borough_median_price, borough_price_appreciation, borough_num_sales, high_development
FROM joined_panel
