-- uses: planar_lots
SELECT row_id, bbl, x_ft, y_ft FROM planar_lots
