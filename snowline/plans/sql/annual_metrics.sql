-- uses: measured_metrics
SELECT year, type, x, y, coalesce(value, 0) AS value
FROM measured_metrics m
WHERE m.value IS NOT NULL OR type IN ('precipitation', 'ski_days', 'snow_days')
