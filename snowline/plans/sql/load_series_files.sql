SELECT
    path, line_number::INT AS line_number, split_part(path, '/', -1)[:-5] AS zone_code, fields[1] AS type,
    fields[2]::INT AS year,
    if(regexp_full_match(fields[3], '-?inf|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast(fields[3] AS DOUBLE), NULL)
        AS value
FROM (
    SELECT path, generate_subscripts(lines, 1) AS line_number, string_split(unnest(lines), ',') AS fields
    FROM (SELECT path, regexp_split_to_array(body, '\r?\n') AS lines FROM series_files WHERE ends_with(path, '.csv'))
)
WHERE line_number > 1 AND len(fields) = 3 AND fields[1] != '' AND regexp_full_match(fields[2], '\d{4}')
