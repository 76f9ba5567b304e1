-- uses: wanted_permits
SELECT row_number() OVER (ORDER BY filed DESC, row_id) AS row_rank, * EXCLUDE (filed)
FROM wanted_permits
QUALIFY row_rank <= 300000
