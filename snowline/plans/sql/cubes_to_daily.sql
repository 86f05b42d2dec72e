-- uses: converted_values
SELECT
    time::DATE AS time, x, y, avg(value) FILTER (variable = 'tg') AS tg, avg(value) FILTER (variable = 'rr') AS rr,
    avg(value) FILTER (variable = 'snow_depth') AS snow_depth
FROM converted_values
GROUP BY ALL
