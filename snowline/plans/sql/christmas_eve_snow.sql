-- uses: decode_cubes, ranked_points
SELECT year(time)::INT AS year, zone_code, zone_name, round_even(d.value * 1e4, 0) / 1e4 AS value, population, rank
FROM decode_cubes d JOIN ranked_points USING (x, y)
WHERE variable = 'snow_depth' AND month(time) = 12 AND day(time) = 24
  AND starts_with(split_part(path, '/', -1), 'sd_') AND ends_with(path, '_' || year(time) || '.nc')
QUALIFY row_number() OVER (PARTITION BY year(time), zone_code ORDER BY d.value IS NULL, rank, y, x, d.value) = 1
