-- Every pair of a grid point, from any table, and a usable geometry that covers it.
-- uses: shape_edges
WITH points AS (
    SELECT x, y FROM grid_annual UNION SELECT x, y FROM grid_daily UNION SELECT unnest(xs), y FROM grid_slabs
), sides AS (
    SELECT *, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS turn
    FROM points JOIN shape_edges ON y BETWEEN south AND north AND x <= east
)
SELECT DISTINCT layer, id, x, y
FROM sides
GROUP BY layer, id, p, x, y
HAVING bool_or(turn = 0 AND x >= west) OR count_if(y < north AND (turn > 0) = (y2 > y1)) % 2 = 1
