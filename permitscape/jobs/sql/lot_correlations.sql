-- uses: lot_values
WITH listed AS (
    SELECT *, list_position([
        'lotarea', 'bldgarea', 'numfloors', 'building_age', 'is_vacant', 'assesstot',
        'value_per_sqft', 'far_proxy', 'dist_to_subway_m', 'within_800m_subway'
    ], column_name) AS place
    FROM lot_values
    WHERE borough IS NOT NULL
)
SELECT
    x.borough,
    x.column_name AS column_a,
    y.column_name AS column_b,
    regr_count(x.value, y.value)::BIGINT AS n_pairs,
    CASE WHEN count(DISTINCT x.value + 0 * y.value) > 1
        AND count(DISTINCT y.value + 0 * x.value) > 1
        THEN corr(x.value, y.value) END AS correlation
FROM listed AS x
JOIN listed AS y ON x.row_id = y.row_id AND x.place > y.place
GROUP BY ALL
