-- uses: district_labels
SELECT
    borough,
    count(*) AS n_rows,
    sum(high_development)::BIGINT AS n_high,
    100 * n_high / n_rows AS pct_high,
    row_number() OVER (ORDER BY pct_high DESC, borough)::INT AS row_rank
FROM district_labels
GROUP BY borough
