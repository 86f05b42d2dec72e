-- uses: annual_metrics
WITH stored AS (
    SELECT year, type, x, y, if(isnan(value), NULL, value) AS stored_value, true AS is_stored
    FROM grid_annual
    QUALIFY row_number() OVER (PARTITION BY year, type, x, y ORDER BY file_name DESC, stored_value DESC NULLS LAST) = 1
)
SELECT
    year, type, x, y, coalesce(fresh.value, stored_value) AS value,
    CASE WHEN fresh.value IS NULL THEN 'kept' WHEN is_stored THEN 'updated' ELSE 'inserted' END AS action
FROM stored FULL JOIN (SELECT * FROM annual_metrics WHERE year IN (2022, 2023)) fresh USING (year, type, x, y)
