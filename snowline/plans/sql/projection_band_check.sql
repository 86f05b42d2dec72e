-- uses: scenario_projections
SELECT
    area_id, type, scenario, count(*) AS compared_count, min(year) AS first_year, max(year) AS last_year,
    count(*) FILTER (side = -1) AS below_count, count(*) FILTER (side = 0) AS inside_count,
    count(*) FILTER (side = 1) AS above_count, avg(obs - model) AS bias, avg(abs(obs - model)) AS mean_abs_error
FROM (SELECT *, CASE WHEN obs < min THEN -1 WHEN obs > max THEN 1 ELSE 0 END AS side FROM scenario_projections)
WHERE min + max + model + obs IS NOT NULL
GROUP BY ALL
