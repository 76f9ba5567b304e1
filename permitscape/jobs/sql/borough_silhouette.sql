-- uses: standardize_features
WITH points AS (
    SELECT borough, (community_board, permit_year) AS id,
        [*COLUMNS(* EXCLUDE (borough, community_board, permit_year))] AS point
    FROM standardize_features
),
to_groups AS (
    SELECT p.borough, p.id, p.borough = q.borough AS own,
        avg(list_distance(p.point, q.point)) FILTER (p.borough != q.borough OR p.id != q.id) AS mean
    FROM points AS p, points AS q
    GROUP BY p.borough, p.id, q.borough
),
scores AS (
    SELECT borough, min(mean) FILTER (own) AS a, min(mean) FILTER (NOT own) AS b,
        if(b IS NULL, NULL, coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS score
    FROM to_groups
    GROUP BY borough, id
)
SELECT
    borough,
    count(*) AS n_points,
    avg(score) AS mean_silhouette,
    (SELECT avg(score) FROM scores) AS overall_silhouette
FROM scores
GROUP BY borough
