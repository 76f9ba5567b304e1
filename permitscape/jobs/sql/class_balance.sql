-- uses: district_labels
SELECT
    high_development,
    if(high_development = 1, 'High Development', 'Low Development') AS label,
    count(*) AS n_rows,
    100 * count(*) / sum(count(*)) OVER () AS pct_rows
FROM district_labels
GROUP BY high_development
