-- uses: change_map, places_in_degrees
SELECT
    x, y, lon, lat,
    max(diff_abs) FILTER (type = 'temperature') AS temperature,
    max(diff_abs) FILTER (type = 'precipitation') AS precipitation,
    max(diff_abs) FILTER (type = 'snow_depth') AS snow_depth,
    max(diff_abs) FILTER (type = 'ski_days') AS ski_days,
    max(diff_abs) FILTER (type = 'snow_days') AS snow_days
FROM change_map JOIN places_in_degrees USING (x, y)
GROUP BY ALL
