-- The slabs with their decoded time, null where it is unreadable, and their file's name, stem and needed variables.
SELECT
    *,
    try_cast(regexp_extract(time_units, '^\w+ since (\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?)$', 1) AS TIMESTAMP)
        + CASE split_part(time_units, ' ', 1)
              WHEN 'days' THEN to_hours(24 * time_offset)
              WHEN 'hours' THEN to_hours(time_offset)
              WHEN 'seconds' THEN to_microseconds(1000000 * time_offset) END AS time,
    split_part(path, '/', -1) AS name,
    regexp_replace(name, '\.[^.]*$', '') AS stem,
    CASE WHEN NOT ends_with(name, '.nc') OR contains(stem, '_fixed') THEN []
         WHEN starts_with(stem, 'sd_') THEN ['snow_depth'] ELSE ['rr', 'tg'] END AS needed
FROM grid_slabs
