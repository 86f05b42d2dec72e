-- uses: source_manifest, route_landed_files
SELECT
    folder, year, min(modified_at) FILTER (family = 'weather') AS weather_at,
    min(modified_at) FILTER (family = 'snow') AS snow_at, greatest(weather_at, snow_at) AS ready_at
FROM landed_files JOIN route_landed_files USING (path) JOIN source_manifest USING (folder, file_name, year)
GROUP BY folder, year
HAVING count(DISTINCT family) = if(year = 1957, 1, 2)
