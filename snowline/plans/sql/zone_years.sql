-- One value per zone, metric and year: the mean of the finite ones.
-- uses: load_series_files
SELECT zone_code, type, year, avg(l.value) AS value FROM load_series_files l WHERE isfinite(l.value) GROUP BY ALL
