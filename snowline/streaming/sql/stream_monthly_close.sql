SELECT
    month_start, count(*) FILTER (on_time) AS on_time_count, count(*) FILTER (NOT on_time) AS late_count,
    avg(tg) FILTER (on_time AND NOT isnan(tg)) AS mean_tg, avg(rr) FILTER (on_time AND NOT isnan(rr)) AS mean_rr,
    avg(snow_depth) FILTER (on_time AND NOT isnan(snow_depth)) AS mean_snow_depth
FROM (
    SELECT DISTINCT ON (time, x, y, received_at)
        *, date_trunc('month', time)::DATE AS month_start,
        received_at < month_start + INTERVAL 1 MONTH + INTERVAL 7 DAY AS on_time
    FROM grid_daily
)
GROUP BY month_start
