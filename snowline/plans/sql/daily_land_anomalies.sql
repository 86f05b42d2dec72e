-- uses: daily_revision_merge, monthly_normals, land_covers
SELECT
    time, count(*) AS point_count, avg(tg - mean_tg) AS mean_anomaly, min(tg - mean_tg) AS min_anomaly,
    max(tg - mean_tg) AS max_anomaly, count(*) FILTER (tg > mean_tg) AS warmer_points
FROM (SELECT *, month(time) AS month FROM daily_revision_merge)
JOIN monthly_normals USING (x, y, month)
SEMI JOIN land_covers USING (x, y)
WHERE tg - mean_tg IS NOT NULL
GROUP BY time
