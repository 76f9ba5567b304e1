-- uses: uncapped_lots
SELECT
    landuse_desc,
    count(*) AS n_lots,
    row_number() OVER (ORDER BY count(*) DESC, landuse_desc)::INT AS row_rank
FROM uncapped_lots
GROUP BY landuse_desc
QUALIFY row_rank <= 10
