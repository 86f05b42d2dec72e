SELECT
    time, x, y, if(isnan(tg), NULL, tg) AS tg, if(isnan(rr), NULL, rr) AS rr,
    if(isnan(snow_depth), NULL, snow_depth) AS snow_depth, received_at
FROM grid_daily
QUALIFY row_number() OVER (PARTITION BY time, x, y ORDER BY received_at DESC) = 1
