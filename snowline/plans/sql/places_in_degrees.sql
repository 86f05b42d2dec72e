-- Longitude and latitude of the yearly grid's points, of all vertices in metres and of all centroids.
-- uses: shape_vertices, shape_measures, utm_constants
SELECT x, y, lon, lat
FROM (
    SELECT
        x, y, y / radius AS xi, (x - 500000) / radius AS eta,
        xi - list_sum([beta[j] * sin(2 * j * xi) * cosh(2 * j * eta) FOR j IN [1, 2, 3, 4]]) AS along,
        eta - list_sum([beta[j] * cos(2 * j * xi) * sinh(2 * j * eta) FOR j IN [1, 2, 3, 4]]) AS across,
        asin(sin(along) / cosh(across)) AS chi,
        15 + degrees(atan2(sinh(across), cos(along))) AS lon,
        degrees(chi + list_sum([delta[k] * sin(2 * k * chi) FOR k IN [1, 2, 3, 4]])) AS lat
    FROM (
        SELECT x, y FROM grid_annual
        UNION SELECT x, y FROM shape_vertices WHERE srid != 4326
        UNION SELECT x, y FROM shape_measures
    ), utm_constants
)
