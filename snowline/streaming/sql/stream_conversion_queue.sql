-- uses: route_landed_files
SELECT path, variable, variable || '_' || stem || '.csv' AS output_name, year
FROM (SELECT *, unnest(variables) AS variable FROM route_landed_files)
