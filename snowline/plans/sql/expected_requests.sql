-- Every area with each projected variable and scenario.
SELECT *, unnest(['RCP45', 'RCP85']) AS scenario
FROM (SELECT *, unnest(['precipitation_amount', 'air_temperature']) AS variable FROM areas)
