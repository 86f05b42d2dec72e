-- uses: daily_revision_merge
SELECT
    x, y, year(time + INTERVAL 6 MONTH)::INT AS winter, count(*) AS reading_count,
    count(*) FILTER (snow_depth > 5) AS snow_days, count(*) FILTER (snow_depth > 25) AS ski_days,
    min(time) FILTER (snow_depth > 5) AS first_snow, max(time) FILTER (snow_depth > 5) AS last_snow,
    max(snow_depth) AS peak_depth, first(time ORDER BY snow_depth DESC, time) AS peak_date
FROM daily_revision_merge
WHERE snow_depth IS NOT NULL
GROUP BY ALL
