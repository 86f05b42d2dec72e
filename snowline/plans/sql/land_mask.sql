-- uses: land_covers
SELECT x, y, count(land_id) > 0 AS on_land, count(land_id) AS land_count, min(land_id) AS land_id
FROM (SELECT DISTINCT x, y FROM grid_annual) LEFT JOIN land_covers USING (x, y)
GROUP BY x, y
