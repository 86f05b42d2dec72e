-- The overlay, with the number of each pair's cell row.
-- uses: meeting_shapes, cell_rows, load_zones
SELECT row_id, cell_id, feature_id, zone_code, zone_name, population, average_age, population_male, population_female
FROM meeting_shapes JOIN cell_rows ON row_id = cell_row JOIN load_zones ON layer = 'zone' AND id = feature_id
WHERE population IS NOT NULL AND status = 'ok'
