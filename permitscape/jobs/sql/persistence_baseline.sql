-- uses: district_labels
WITH carried AS (
    SELECT permit_year, high_development AS truth, lag(high_development) OVER years AS guess,
        lag(total_permits) OVER years AS score
    FROM district_labels
    WINDOW years AS (PARTITION BY borough, community_board ORDER BY permit_year)
    QUALIFY guess IS NOT NULL
)
SELECT
    permit_year,
    count(*) FILTER (truth = 0 AND guess = 0) AS tn,
    count(*) FILTER (truth = 0 AND guess = 1) AS fp,
    count(*) FILTER (truth = 1 AND guess = 0) AS fn,
    count(*) FILTER (truth = 1 AND guess = 1) AS tp,
    (tp + tn) / count(*) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    (
        SELECT avg((sign(p.score - n.score) + 1) / 2)
        FROM carried AS p JOIN carried AS n USING (permit_year)
        WHERE p.truth = 1 AND n.truth = 0 AND p.permit_year = carried.permit_year
    ) AS roc_auc
FROM carried
GROUP BY permit_year
