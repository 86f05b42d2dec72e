-- uses: zone_sample_points
WITH normals AS (
    SELECT x AS grid_x, y AS grid_y, avg(value) AS normal
    FROM grid_annual
    WHERE type = 'temperature' AND isfinite(value) AND year BETWEEN 1991 AND 2020
    GROUP BY x, y
), nearest AS (
    SELECT
        zone_code, point_type, grid_x, grid_y,
        round(sqrt((x - grid_x) ^ 2 + (y - grid_y) ^ 2), 3) AS distance_m, normal
    FROM zone_sample_points LEFT JOIN normals ON round(sqrt((x - grid_x) ^ 2 + (y - grid_y) ^ 2), 3) <= 3000
    QUALIFY row_number() OVER (PARTITION BY zone_code, point_type ORDER BY distance_m, grid_y, grid_x) = 1
)
SELECT n.*, n.normal - centre.normal AS diff_from_centre
FROM nearest n JOIN nearest centre ON centre.zone_code = n.zone_code AND centre.point_type = 'centroid'
