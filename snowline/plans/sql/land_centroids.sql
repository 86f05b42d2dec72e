-- uses: shape_measures
SELECT land_id, area AS area_m2, outline AS outline_m, x AS centroid_x, y AS centroid_y
FROM shape_measures JOIN land ON layer = 'land' AND id = land_id
WHERE geom.srid = 25833
