-- uses: point_covers, land_covers, load_zones
SELECT
    zone_code, type, year, count(*) AS value_count,
    avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM grid_annual
JOIN (
    SELECT DISTINCT zone_code, x, y
    FROM point_covers JOIN load_zones ON layer = 'zone' AND id = feature_id AND status = 'ok'
) USING (x, y)
SEMI JOIN land_covers USING (x, y)
WHERE isfinite(value)
GROUP BY ALL
