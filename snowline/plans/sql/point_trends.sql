-- uses: point_years
SELECT
    type, x, y, count(*)::INT AS year_count, 10 * regr_slope(value, year) AS slope_per_decade,
    regr_intercept(value, year - 2022) AS fitted_2022,
    if(count(DISTINCT value) > 1, regr_r2(value, year), NULL) AS r_squared
FROM point_years
GROUP BY type, x, y
HAVING count(*) >= 2
