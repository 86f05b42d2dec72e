-- uses: daily_revision_merge
SELECT
    time, count(snow_depth) AS point_count, count(*) FILTER (snow_depth > 5) AS snow_points,
    count(*) FILTER (snow_depth > 25) AS ski_points, avg(snow_depth) AS mean_depth,
    count(*) FILTER (versions > 1) AS revised_points
FROM daily_revision_merge
JOIN (SELECT time, x, y, count(DISTINCT received_at) AS versions FROM grid_daily GROUP BY ALL) USING (time, x, y)
GROUP BY time
