-- uses: ranked_points
SELECT zone_code, time, round_even(d.snow_depth * 1e4, 0) / 1e4 AS snow_depth, cell_id, rank
FROM grid_daily d JOIN ranked_points USING (x, y)
WHERE NOT isnan(d.snow_depth)
QUALIFY row_number() OVER (PARTITION BY zone_code, time ORDER BY rank, y, x, received_at DESC) = 1
