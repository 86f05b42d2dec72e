-- uses: annual_csv_folder
SELECT
    file_name, name_year, count(*) AS row_count, count(*) FILTER (value IS NULL) AS missing_values,
    count(*) FILTER (type NOT IN ('temperature', 'precipitation', 'snow_depth', 'ski_days', 'snow_days'))
        AS unknown_types,
    count(*) FILTER (name_year IS NULL OR year != name_year) AS wrong_years,
    count(*) FILTER (copies > 1) AS repeated_keys, count(*) FILTER (versions > 1) AS conflicting_keys
FROM (
    SELECT *, count(*) OVER same_key AS copies, count(DISTINCT value) OVER same_key AS versions
    FROM annual_csv_folder
    WINDOW same_key AS (PARTITION BY year, type, x, y)
)
GROUP BY ALL
