-- Every vertex of the usable geometries as stored, with its place counted from 1.
-- uses: usable_shapes
SELECT layer, id, srid, p, r, generate_subscripts(ring, 1) AS v, unnest(ring, recursive := true)
FROM (
    SELECT layer, id, srid, p, generate_subscripts(rings, 1) AS r, unnest(rings) AS ring
    FROM (
        SELECT layer, id, geom.srid, generate_subscripts(geom.polygons, 1) AS p, unnest(geom.polygons) AS rings
        FROM usable_shapes
    )
)
