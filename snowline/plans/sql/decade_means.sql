-- Counts and means of the two decades for every metric and land point.
-- uses: land_covers
SELECT
    type, x, y,
    count(known) FILTER (year <= 1969) AS baseline_count, count(known) FILTER (year >= 2013) AS latest_count,
    avg(known) FILTER (year <= 1969) AS baseline, avg(known) FILTER (year >= 2013) AS latest,
    round_even((latest - baseline) * 1e4, 0) / 1e4 AS diff_abs,
    if(baseline = 0, nullif(latest, 0) * 'inf'::DOUBLE, round_even(latest / baseline * 1e4, 0) / 1e4) AS diff_rel
FROM (SELECT *, if(isnan(value), NULL, value) AS known FROM grid_annual) SEMI JOIN land_covers USING (x, y)
WHERE regexp_matches(file_name, '\d{4}\.csv$') AND (year BETWEEN 1960 AND 1969 OR year BETWEEN 2013 AND 2022)
GROUP BY type, x, y
