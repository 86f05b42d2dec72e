SELECT
    path, regexp_extract(path, '(?s)^(.*)/', 1) AS folder, split_part(path, '/', -1) AS file_name,
    regexp_replace(file_name, '\.[^.]*$', '') AS stem, try_cast(regexp_extract(stem, '\d{4}$') AS INT) AS year,
    CASE WHEN NOT ends_with(file_name, '.nc') OR contains(stem, '_fixed') THEN 'ignored'
         WHEN starts_with(stem, 'sd_') THEN 'snow' ELSE 'weather' END AS route,
    CASE route WHEN 'snow' THEN ['snow_depth'] WHEN 'weather' THEN ['tg', 'rr'] ELSE [] END AS variables
FROM (SELECT DISTINCT path FROM landed_files)
