-- uses: ranked_points
SELECT zone_code, zone_name, type, year, round_even(known * 1e4, 0) / 1e4 AS value, cell_id, rank
FROM (SELECT *, if(isnan(value), NULL, value) AS known FROM grid_annual) JOIN ranked_points USING (x, y)
QUALIFY row_number() OVER (PARTITION BY zone_code, type, year ORDER BY known IS NULL, rank, y, x, known) = 1
