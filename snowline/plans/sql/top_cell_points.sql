-- uses: ranked_rows, shape_measures, places_in_degrees
SELECT zone_code, rank, zone_name, cell_id, population, round(lon, 5) AS lon, round(lat, 5) AS lat
FROM ranked_rows JOIN shape_measures ON layer = 'cell' AND id = row_id LEFT JOIN places_in_degrees USING (x, y)
WHERE rank <= 10
