-- Every pair of a ranked cell and a grid point that it covers.
-- uses: ranked_rows, point_covers
SELECT cell_id, zone_code, zone_name, rank, population, x, y
FROM ranked_rows JOIN point_covers ON layer = 'cell' AND id = row_id
