-- uses: change_map, ranked_points, rank_zone_cells
SELECT
    zone_code, sum(c.population)::BIGINT AS population,
    coalesce(sum(c.population) FILTER (diff_abs IS NOT NULL), 0)::BIGINT AS known_population,
    coalesce(sum(c.population) FILTER (diff_abs <= -20), 0)::BIGINT AS exposed_population,
    sum(diff_abs * c.population) / nullif(known_population, 0) AS mean_change
FROM rank_zone_cells c
LEFT JOIN (
    SELECT cell_id, first(diff_abs ORDER BY y, x) AS diff_abs
    FROM ranked_points JOIN change_map m USING (x, y)
    WHERE type = 'ski_days' AND isfinite(m.diff_abs)
    GROUP BY cell_id
) USING (cell_id)
GROUP BY zone_code
