-- uses: scenario_projections
SELECT
    area_id, area, type, if(year <= 2060, '2031-2060', '2071-2100') AS period,
    avg(value) FILTER (scenario = 'RCP45') AS rcp45, avg(value) FILTER (scenario = 'RCP85') AS rcp85,
    rcp85 - rcp45 AS gap
FROM (SELECT area_id, area, type, scenario, year, avg(model) AS value FROM scenario_projections GROUP BY ALL)
WHERE value IS NOT NULL AND (year BETWEEN 2031 AND 2060 OR year BETWEEN 2071 AND 2100)
GROUP BY area_id, area, type, period
