-- uses: zone_timeseries, rank_zone_cells
SELECT
    type, year, count(*) AS zone_count, sum(weight)::BIGINT AS population,
    sum(value * weight) / nullif(sum(weight), 0) AS weighted_value, avg(value) AS plain_value
FROM zone_timeseries
JOIN (SELECT zone_code, sum(population) AS weight FROM rank_zone_cells GROUP BY zone_code) USING (zone_code)
WHERE value IS NOT NULL
GROUP BY type, year
