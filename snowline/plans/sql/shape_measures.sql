-- Area, outline length and centre of area of the usable geometries.
-- uses: shape_edges
WITH shifted AS (
    SELECT
        layer, id, p, r, min(x1) OVER shape AS x0, min(y1) OVER shape AS y0,
        x1 - x0 AS xa, y1 - y0 AS ya, x2 - x0 AS xb, y2 - y0 AS yb, xa * yb - xb * ya AS twice_area
    FROM shape_edges
    WINDOW shape AS (PARTITION BY layer, id)
), rings AS (
    SELECT
        layer, id, x0, y0,
        abs(sum(twice_area)) / 2 * if(r = 1, 1, -1) AS size,
        sum((xa + xb) * twice_area) / nullif(3 * sum(twice_area), 0) AS ring_x,
        sum((ya + yb) * twice_area) / nullif(3 * sum(twice_area), 0) AS ring_y,
        sum(sqrt((xb - xa) ^ 2 + (yb - ya) ^ 2)) AS length
    FROM shifted
    GROUP BY layer, id, x0, y0, p, r
)
SELECT
    layer, id, sum(size) AS area, sum(length) AS outline,
    x0 + sum(size * ring_x) / nullif(sum(size), 0) AS x, y0 + sum(size * ring_y) / nullif(sum(size), 0) AS y
FROM rings
GROUP BY layer, id, x0, y0
