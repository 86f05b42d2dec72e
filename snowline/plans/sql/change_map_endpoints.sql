-- uses: land_covers
SELECT
    type, x, y, land_id, round_even((latest - baseline) * 1e4, 0) / 1e4 AS diff_abs,
    if(baseline = 0, nullif(latest, 0) * 'inf'::DOUBLE, round_even(latest / baseline * 1e4, 0) / 1e4) AS diff_rel
FROM (
    SELECT
        type, x, y, avg(value) FILTER (year <= 1969 AND NOT isnan(value)) AS baseline,
        avg(value) FILTER (year >= 2013 AND NOT isnan(value)) AS latest
    FROM grid_annual
    WHERE regexp_matches(file_name, '(1960|1969|2013|2022)\.csv$')
      AND (year BETWEEN 1960 AND 1969 OR year BETWEEN 2013 AND 2022)
    GROUP BY ALL
) JOIN land_covers USING (x, y)
