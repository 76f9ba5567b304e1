-- uses: panel_values
WITH listed AS (
    SELECT *, list_position([
        'total_permits', 'new_buildings', 'major_alterations', 'permit_growth_yoy',
        'permits_3yr_avg', 'avg_lot_area', 'avg_bldg_area', 'avg_floors', 'avg_building_age',
        'pct_vacant', 'avg_assessed_value', 'avg_value_per_sqft', 'avg_dist_to_subway_m',
        'pct_within_800m_subway', 'borough_median_price', 'borough_price_appreciation',
        'high_development'
    ], column_name) AS place
    FROM panel_values
)
SELECT
    x.column_name AS column_a,
    y.column_name AS column_b,
    regr_count(x.value, y.value)::BIGINT AS n_pairs,
    CASE WHEN count(DISTINCT x.value + 0 * y.value) > 1
        AND count(DISTINCT y.value + 0 * x.value) > 1
        THEN corr(x.value, y.value) END AS correlation
FROM listed AS x
JOIN listed AS y ON x.id = y.id AND x.place > y.place
GROUP BY ALL
