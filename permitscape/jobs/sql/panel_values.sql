-- uses: build_panel
SELECT *
FROM (
    SELECT
        concat_ws('|', borough, community_board, permit_year) AS id,
        COLUMNS(* EXCLUDE (borough))::DOUBLE,
        coalesce(pct_within_800m_subway > 0.5, false)::DOUBLE AS within_800m_subway
    FROM build_panel
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (id))))
