-- uses: timed_slabs
SELECT
    path, variable, time, x, y,
    if(isnan(stored) OR stored = fill_value, NULL, stored * coalesce(scale_factor, 1) + coalesce(add_offset, 0))
        AS value
FROM (SELECT *, unnest(xs) AS x, raw[generate_subscripts(xs, 1)] AS stored FROM timed_slabs WHERE time IS NOT NULL)
