-- uses: change_map
SELECT
    type, tile_size, floor(x / tile_size)::BIGINT AS tile_x, floor(y / tile_size)::BIGINT AS tile_y,
    count(*) AS point_count, avg(diff_abs) AS mean_change, min(diff_abs) AS min_change, max(diff_abs) AS max_change
FROM (SELECT *, unnest([3000, 12000, 48000]) AS tile_size FROM change_map WHERE isfinite(diff_abs))
GROUP BY ALL
