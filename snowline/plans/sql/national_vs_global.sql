-- uses: national_averages, global_anomalies
WITH series AS (
    SELECT 'national' AS scope, type, year, value
    FROM national_averages
    WHERE type IN ('temperature', 'precipitation') AND value IS NOT NULL
    UNION ALL
    SELECT 'world', type, year, avg(value) * if(type = 'temperature', 5 / 9, 1)
    FROM (FROM global_anomalies WHERE value IS NOT NULL QUALIFY edition_id = max(edition_id) OVER (PARTITION BY type))
    GROUP BY type, year
)
SELECT
    type, year, max(anomaly) FILTER (scope = 'national') AS national_anomaly,
    max(anomaly) FILTER (scope = 'world') AS global_anomaly, national_anomaly - global_anomaly AS gap
FROM (
    SELECT *, value - avg(value) FILTER (year BETWEEN 1961 AND 1990) OVER (PARTITION BY scope, type) AS anomaly
    FROM series
)
GROUP BY type, year
