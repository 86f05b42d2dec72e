-- The ranked cells, with the number of each one's row.
-- uses: overlay_rows
SELECT
    row_id, cell_id, zone_code, zone_name,
    row_number() OVER (PARTITION BY zone_code ORDER BY population DESC, cell_id)::INT AS rank,
    population, average_age, population_male, population_female
FROM (SELECT * FROM overlay_rows QUALIFY count(*) OVER (PARTITION BY cell_id) = 1)
