-- uses: daily_revision_merge, ranked_points
SELECT
    zone_code, if(year <= 1990, '1961-1990', '1991-2020') AS period, count(*) AS year_count,
    count(*) FILTER (snow_depth > 5) AS white_years, white_years / year_count AS white_share,
    avg(snow_depth) AS mean_depth, max(year) FILTER (snow_depth > 5) AS last_white_year
FROM (
    SELECT zone_code, year(time)::INT AS year, snow_depth
    FROM daily_revision_merge JOIN ranked_points USING (x, y)
    WHERE month(time) = 12 AND day(time) = 24 AND snow_depth IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY zone_code, time ORDER BY rank, y, x) = 1
)
WHERE year BETWEEN 1961 AND 2020
GROUP BY zone_code, period
