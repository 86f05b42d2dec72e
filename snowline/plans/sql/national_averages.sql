-- uses: zone_timeseries
SELECT type, year, avg(z.value) AS value, count(z.value) AS zone_count FROM zone_timeseries z GROUP BY type, year
