-- uses: correlation_matrix
SELECT
    side,
    row_number() OVER (PARTITION BY side ORDER BY direction * correlation, column_b)::INT
        AS row_rank,
    column_b AS feature,
    correlation
FROM correlation_matrix, (VALUES ('lowest', 1), ('highest', -1)) AS sides(side, direction)
WHERE column_a = 'high_development' AND correlation IS NOT NULL
QUALIFY row_rank <= 5
