-- The five yearly metrics of the daily readings, null where a variable is missing throughout.
SELECT
    year, unnest(['temperature', 'precipitation', 'snow_depth', 'ski_days', 'snow_days']) AS type, x, y,
    unnest(metrics) AS value
FROM (
    SELECT
        year(time)::INT AS year, x, y,
        [avg(tg), sum(rr), avg(snow_depth), sum((snow_depth > 25)::DOUBLE), sum((snow_depth > 5)::DOUBLE)] AS metrics
    FROM (
        SELECT
            time, x, y, if(isnan(tg), NULL, tg) AS tg, if(isnan(rr), NULL, rr) AS rr,
            if(isnan(snow_depth), NULL, snow_depth) AS snow_depth
        FROM grid_daily
    )
    GROUP BY ALL
)
