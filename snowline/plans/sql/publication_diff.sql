-- uses: zone_timeseries, load_series_files
WITH published AS (
    SELECT zone_code, type, year, path, if(isinf(value), value, round_even(value * 1e4, 0) / 1e4) AS old_value
    FROM load_series_files
    QUALIFY row_number() OVER (PARTITION BY zone_code, type, year ORDER BY path DESC, line_number DESC) = 1
)
SELECT
    zone_code, type, year, old_value, value AS new_value,
    CASE WHEN path IS NULL THEN 'added' WHEN cell_id IS NULL THEN 'removed'
         WHEN old_value IS NOT DISTINCT FROM value THEN 'same' ELSE 'changed' END AS change
FROM published FULL JOIN zone_timeseries USING (zone_code, type, year)
