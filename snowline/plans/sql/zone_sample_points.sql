-- uses: ranked_rows, shape_measures
WITH centres AS (
    SELECT * FROM ranked_rows JOIN shape_measures ON layer = 'cell' AND id = row_id WHERE rank = 1
)
SELECT
    zone_code, zone_name, 'centroid' AS point_type, NULL::INT AS distance, NULL::INT AS bearing,
    cell_id, population, x, y
FROM centres
UNION ALL
SELECT zone_code, zone_name, km || 'km:' || side, km * 1000, bearing, NULL, NULL, x + km * dx, y + km * dy
FROM centres, (VALUES (5), (10), (20)) distances(km), (
    VALUES ('right', 0, 1000, 0), ('top', 90, 0, 1000), ('left', 180, -1000, 0), ('bottom', 270, 0, -1000)
) bearings(side, bearing, dx, dy)
