-- The geometries of all three layers that are usable.
-- uses: cell_rows
SELECT *
FROM (
    SELECT 'cell' AS layer, row_id AS id, geom FROM cell_rows
    UNION ALL SELECT 'zone', feature_id, geom FROM zones
    UNION ALL SELECT 'land', land_id, geom FROM land
)
WHERE geom.srid IN (25833, 32633, 4326)
  AND list_bool_and([coalesce(len(rings) > 0, false) FOR rings IN geom.polygons])
  AND list_bool_and([coalesce(len(list_distinct(ring)) >= 3, false) FOR ring IN flatten(geom.polygons)])
  AND list_bool_and([coalesce(isfinite(v.x) AND isfinite(v.y), false) FOR v IN flatten(flatten(geom.polygons))])
