-- uses: clean_lots
SELECT
    row_id,
    bbl,
    coalesce(COLUMNS(* EXCLUDE (row_id, bbl)), median(COLUMNS(* EXCLUDE (row_id, bbl))) OVER ()),
    ((SELECT list_count([max(bldgarea), max(numfloors), max(assesstot), max(value_per_sqft),
        max(far_proxy)]) FROM clean_lots)
        - list_count([bldgarea, numfloors, assesstot, value_per_sqft, far_proxy]))::INT AS n_filled
FROM (SELECT row_id, bbl, bldgarea, numfloors, assesstot, value_per_sqft, far_proxy FROM clean_lots)
