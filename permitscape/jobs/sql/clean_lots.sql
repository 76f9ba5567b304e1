-- uses: uncapped_lots
SELECT lot.* REPLACE (
    if(lot.bldgarea > cap.bldgarea, cap.bldgarea, lot.bldgarea) AS bldgarea,
    if(lot.assesstot > cap.assesstot, cap.assesstot, lot.assesstot) AS assesstot,
    if(lot.value_per_sqft > cap.value_per_sqft, cap.value_per_sqft, lot.value_per_sqft)
        AS value_per_sqft,
    if(lot.far_proxy > cap.far_proxy, cap.far_proxy, lot.far_proxy) AS far_proxy
)
FROM uncapped_lots AS lot, (
    SELECT quantile_cont(COLUMNS(['bldgarea', 'assesstot', 'value_per_sqft', 'far_proxy']), 0.99)
    FROM uncapped_lots
) AS cap
