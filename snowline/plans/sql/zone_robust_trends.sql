-- uses: zone_years
SELECT
    zone_code, type, count(DISTINCT a.year)::INT + 1 AS year_count,
    10 * median((b.value - a.value) / (b.year - a.year)) AS slope_per_decade,
    count(*) FILTER (b.value > a.value) AS rising_pairs, count(*) FILTER (b.value < a.value) AS falling_pairs,
    (rising_pairs - falling_pairs) / count(*) AS tau
FROM zone_years a JOIN zone_years b USING (zone_code, type)
WHERE a.year < b.year
GROUP BY zone_code, type
