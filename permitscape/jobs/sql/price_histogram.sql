-- uses: clean_sales
WITH kept AS (
    SELECT borough, price_per_sqft AS v
    FROM clean_sales
    WHERE v BETWEEN 1 AND (SELECT quantile_cont(price_per_sqft, 0.95) FROM clean_sales)
),
bins AS (
    SELECT
        borough,
        min(v) - if(min(v) = max(v), 0.5, 0) AS lo,
        max(v) + if(min(v) = max(v), 0.5, 0) AS hi,
        unnest(range(1, 41))::INT AS bin_no
    FROM kept
    GROUP BY borough
)
SELECT
    borough,
    bin_no,
    lo + (bin_no - 1) * (hi - lo) / 40 AS bin_low,
    lo + bin_no * (hi - lo) / 40 AS bin_high,
    count(*) FILTER (if(v = hi, 40, floor(40 * (v - lo) / (hi - lo)) + 1) = bin_no) AS n_sales
FROM bins
JOIN kept USING (borough)
GROUP BY borough, bin_no, lo, hi
