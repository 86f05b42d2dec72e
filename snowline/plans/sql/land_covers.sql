-- Every pair of a grid point and a land row in the grid's coordinate system that covers it.
-- uses: point_covers
SELECT x, y, land_id FROM point_covers JOIN land ON layer = 'land' AND id = land_id WHERE geom.srid = 25833
