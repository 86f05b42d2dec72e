-- uses: shape_vertices, places_in_degrees
SELECT
    id AS land_id, p::INT AS polygon_number, r::INT AS ring_number, v::INT AS vertex_number,
    round_even(if(srid = 4326, x, lon) * 1e5, 0) / 1e5 AS lon, round_even(if(srid = 4326, y, lat) * 1e5, 0) / 1e5 AS lat
FROM shape_vertices LEFT JOIN places_in_degrees USING (x, y)
WHERE layer = 'land'
