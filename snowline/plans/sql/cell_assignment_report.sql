-- uses: cell_rows, usable_shapes, cell_zone_overlay
WITH cells AS (
    SELECT
        cell_id, count(*) AS row_count, max(population) AS greatest_population,
        bool_or(population IS NOT NULL AND id IS NOT NULL) AS is_placeable
    FROM cell_rows LEFT JOIN usable_shapes ON layer = 'cell' AND id = row_id
    GROUP BY cell_id
)
SELECT
    cell_id, row_count, greatest_population AS population, count(zone_code) AS pair_count,
    list_sort(list_distinct(list(zone_code))) AS zone_codes,
    CASE WHEN greatest_population IS NULL THEN 'no_population' WHEN NOT is_placeable THEN 'bad_geometry'
         WHEN pair_count = 0 THEN 'outside' WHEN pair_count = 1 THEN 'ranked'
         WHEN len(zone_codes) > 1 THEN 'border' ELSE 'repeated' END AS status
FROM cells LEFT JOIN cell_zone_overlay USING (cell_id)
GROUP BY cell_id, row_count, greatest_population, is_placeable
