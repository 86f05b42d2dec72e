-- uses: land_covers
SELECT
    type, x, y, round_even((latest - baseline) * 1e4, 0) / 1e4 AS diff_abs,
    if(baseline = 0, nullif(latest, 0) * 'inf'::DOUBLE, round_even(latest / baseline * 1e4, 0) / 1e4) AS diff_rel
FROM (
    SELECT
        type, x, y, avg(value) FILTER (year <= 1990 AND NOT isnan(value)) AS baseline,
        avg(value) FILTER (year >= 1991 AND NOT isnan(value)) AS latest
    FROM grid_annual
    WHERE regexp_matches(file_name, '\d{4}\.csv$') AND year BETWEEN 1961 AND 2020
    GROUP BY ALL
) SEMI JOIN land_covers USING (x, y)
