SELECT *, count(*) OVER (PARTITION BY file_key) AS sharing_count
FROM (
    SELECT
        area_id, lower(regexp_replace(area, '[^\pL\pN_]+', '-', 'g')) AS slug,
        coalesce('county-' || nullif(area_code, ''), slug) AS file_key
    FROM areas
)
