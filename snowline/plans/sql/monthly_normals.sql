-- uses: daily_revision_merge
SELECT
    x, y, month(time)::INT AS month, count(*) AS reading_count, avg(tg) AS mean_tg, avg(rr) AS mean_rr,
    avg(snow_depth) AS mean_snow_depth, count(*) FILTER (snow_depth > 5) / nullif(count(snow_depth), 0) AS snow_share
FROM daily_revision_merge
WHERE year(time) BETWEEN 1991 AND 2020
GROUP BY ALL
