-- uses: daily_revision_merge
SELECT
    x, y, min(time) AS start_date, max(time) AS end_date, count(*) AS reading_count, max(snow_depth) AS peak_depth,
    max(time) = max(last_reading) AS ongoing
FROM (
    SELECT
        *, max(time) OVER (PARTITION BY x, y) AS last_reading,
        row_number() OVER (PARTITION BY x, y ORDER BY time)
            - row_number() OVER (PARTITION BY x, y, snow_depth > 25 ORDER BY time) AS run
    FROM daily_revision_merge
    WHERE snow_depth IS NOT NULL
)
WHERE snow_depth > 25
GROUP BY x, y, run
