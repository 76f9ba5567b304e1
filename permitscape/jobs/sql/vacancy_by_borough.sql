-- uses: uncapped_lots
SELECT
    borough,
    count(*) AS n_lots,
    sum(is_vacant)::BIGINT AS vacant_count,
    vacant_count / n_lots AS vacant_pct
FROM uncapped_lots
WHERE borough IS NOT NULL
GROUP BY borough
