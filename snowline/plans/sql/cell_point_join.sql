-- uses: rank_zone_cells, ranked_points
SELECT
    cell_id, if(x IS NULL, 0, row_number() OVER (PARTITION BY cell_id ORDER BY y, x))::INT AS point_number,
    zone_code, rank, x, y
FROM rank_zone_cells
LEFT JOIN (SELECT cell_id, x, y FROM ranked_points SEMI JOIN grid_annual USING (x, y)) USING (cell_id)
