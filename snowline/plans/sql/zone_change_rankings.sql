-- uses: zone_change_table, load_zones
SELECT
    type, direction,
    row_number() OVER (PARTITION BY type, direction ORDER BY diff_abs * factor, zone_code)::INT AS position,
    zone_code, zone_name, baseline, latest, diff_abs
FROM (SELECT *, unnest(['highest', 'lowest']) AS direction, unnest([-1, 1]) AS factor FROM zone_change_table)
LEFT JOIN (
    SELECT zone_code, first(zone_name ORDER BY feature_id) AS zone_name FROM load_zones GROUP BY zone_code
) USING (zone_code)
WHERE isfinite(diff_abs)
QUALIFY position <= 10
