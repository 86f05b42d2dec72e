-- uses: point_years, land_covers
SELECT
    type, year, count(*) AS point_count, count(*) FILTER (value > high) AS record_highs,
    count(*) FILTER (value < low) AS record_lows, count(*) FILTER (place = 1) AS standing_highs
FROM (
    SELECT
        *, max(value) OVER earlier AS high, min(value) OVER earlier AS low,
        row_number() OVER (PARTITION BY type, x, y ORDER BY value DESC, year) AS place
    FROM point_years SEMI JOIN land_covers USING (x, y)
    WINDOW earlier AS (PARTITION BY type, x, y ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
GROUP BY type, year
