-- uses: build_panel
SELECT
    id.*,
    if(
        min(COLUMNS(* EXCLUDE (id))) OVER () = max(COLUMNS(* EXCLUDE (id))) OVER (),
        0,
        (COLUMNS(* EXCLUDE (id)) - avg(COLUMNS(* EXCLUDE (id))) OVER ())
            / stddev_pop(COLUMNS(* EXCLUDE (id))) OVER ()
    )
FROM (
    SELECT
        struct_pack(borough, community_board, permit_year) AS id,
        total_permits, pct_vacant, avg_assessed_value, avg_dist_to_subway_m,
        pct_within_800m_subway, avg_building_age, avg_floors, permits_3yr_avg, borough_median_price
    FROM build_panel
)
WHERE COLUMNS(*) IS NOT NULL
