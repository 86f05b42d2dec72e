-- uses: measured_metrics, ranked_points
SELECT zone_code, type, year, round_even(value * 1e4, 0) / 1e4 AS value, cell_id, rank
FROM measured_metrics m JOIN ranked_points USING (x, y)
WHERE m.value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY zone_code, type, year ORDER BY rank, y, x) = 1
