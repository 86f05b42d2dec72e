-- One value per grid point, metric and year: the mean of the finite ones.
SELECT type, x, y, year, avg(a.value) AS value FROM grid_annual a WHERE isfinite(a.value) GROUP BY ALL
