-- As text, a binary value shows line ends, quotes and all bytes beyond ASCII as \xNN.
WITH files AS (
    SELECT
        edition_id, series,
        [[trim(field, ' ",') FOR field IN regexp_extract_all(line || ',', '( *"[^"]*" *|[^,]*),')]
         FOR line IN regexp_split_to_array(
             replace(replace(content::VARCHAR, '\x22', '"'), '\x27', ''''), '(\\x0D)?\\x0A')] AS lines
    FROM anomaly_files
    WHERE series IN ('temperature', 'precipitation')
), records AS (
    SELECT
        edition_id, series, unnest(lines[8:]) AS fields, list_position(lines[7], 'Year') AS year_at,
        list_position(lines[7], if(series = 'temperature', 'Earth''s surface (land and ocean)', 'Anomaly')) AS value_at
    FROM files
)
SELECT
    edition_id, try_cast(fields[year_at] AS INT) AS year, series AS type,
    if(regexp_full_match(fields[value_at], '[-+.\deE]+'), try_cast(fields[value_at] AS DOUBLE), NULL)
        * if(series = 'precipitation', 25.4, 1) AS value
FROM records
WHERE value_at IS NOT NULL AND regexp_full_match(fields[year_at], '\+?\d+') AND year >= 1957
