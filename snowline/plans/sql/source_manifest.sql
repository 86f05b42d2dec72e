-- uses: route_landed_files
SELECT folder, file_name, family, year::INT AS year
FROM (SELECT DISTINCT folder FROM route_landed_files), (
    SELECT 'grid2020_' || range || '.nc' AS file_name, 'weather' AS family, range AS year FROM range(1957, 2024)
    UNION ALL SELECT 'sd_' || range || '.nc', 'snow', range FROM range(1958, 2024)
)
