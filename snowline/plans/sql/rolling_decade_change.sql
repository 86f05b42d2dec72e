-- uses: point_years
SELECT
    type, x, y, year, (count(*) OVER last_ten)::INT AS year_count, avg(value) OVER last_ten AS decade_mean,
    avg(value) FILTER (year BETWEEN 1960 AND 1969) OVER (PARTITION BY type, x, y) AS baseline,
    decade_mean - baseline AS change
FROM point_years
WINDOW last_ten AS (PARTITION BY type, x, y ORDER BY year RANGE 9 PRECEDING)
