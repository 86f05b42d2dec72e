-- uses: load_series_files
SELECT
    zone_code, type, avg(value) FILTER (year <= 1969) AS baseline, avg(value) FILTER (year >= 2013) AS latest,
    round_even((latest - baseline) * 1e4, 0) / 1e4 AS diff_abs,
    if(baseline = 0, nullif(latest, 0) * 'inf'::DOUBLE, round_even(latest / baseline * 1e4, 0) / 1e4) AS diff_rel
FROM load_series_files
WHERE year BETWEEN 1960 AND 1969 OR year BETWEEN 2013 AND 2022
GROUP BY zone_code, type
