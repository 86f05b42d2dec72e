-- Every edge of the usable geometries in metres, closing edges included.
-- uses: shape_vertices, utm_constants
WITH metres AS (
    SELECT
        layer, id, p, r, v,
        sinh(atanh(sin(radians(y)) * (srid = 4326)::INT) - eccentricity * atanh(eccentricity * sin(radians(y)))) AS t,
        atan2(t, cos(radians(x - 15))) AS xi,
        atanh(sin(radians(x - 15)) * (srid = 4326)::INT / sqrt(1 + t * t)) AS eta,
        if(srid = 4326, 500000 + radius * (eta + list_sum(
            [alpha[j] * cos(2 * j * xi) * sinh(2 * j * eta) FOR j IN [1, 2, 3, 4]])), x) AS x1,
        if(srid = 4326, radius * (xi + list_sum(
            [alpha[j] * sin(2 * j * xi) * cosh(2 * j * eta) FOR j IN [1, 2, 3, 4]])), y) AS y1
    FROM shape_vertices, utm_constants
)
SELECT
    layer, id, p, r, v, x1, y1,
    coalesce(lead(x1) OVER ring, first(x1) OVER ring) AS x2,
    coalesce(lead(y1) OVER ring, first(y1) OVER ring) AS y2,
    least(x1, x2) AS west, greatest(x1, x2) AS east, least(y1, y2) AS south, greatest(y1, y2) AS north
FROM metres
WINDOW ring AS (PARTITION BY layer, id, p, r ORDER BY v)
