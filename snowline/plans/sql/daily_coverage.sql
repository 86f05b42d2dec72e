WITH readings AS (
    SELECT
        year(time)::INT AS year, time, x, y,
        unnest(['tg', 'rr', 'snow_depth']) AS variable, unnest([tg, rr, snow_depth]) AS value
    FROM grid_daily
)
SELECT
    year, variable, day_count, count(*) AS point_count, count(*) FILTER (valid = day_count) AS full_points,
    count(*) FILTER (valid NOT IN (0, day_count)) AS gappy_points, count(*) FILTER (valid = 0) AS empty_points,
    sum(valid) / (day_count * count(*)) AS coverage
FROM (SELECT year, variable, x, y, count(DISTINCT time) FILTER (NOT isnan(value)) AS valid FROM readings GROUP BY ALL)
JOIN (SELECT year, count(DISTINCT time) AS day_count FROM readings GROUP BY year) USING (year)
GROUP BY year, variable, day_count
