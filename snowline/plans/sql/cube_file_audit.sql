-- uses: timed_slabs
SELECT
    path,
    CASE WHEN needed = [] THEN 'ignored' WHEN lacking != [] THEN 'missing_variable' ELSE 'ok' END AS status,
    lacking AS missing_variables, name_year, len(times) AS step_count,
    list_min(times) AS first_time, list_max(times) AS last_time,
    if(name_year IS NULL, NULL, len([t FOR t IN times IF year(t) != name_year])) AS steps_outside_year
FROM (
    SELECT *, [v FOR v IN needed IF NOT list_contains(held, v)] AS lacking
    FROM (
        SELECT
            path, needed, try_cast(regexp_extract(stem, '\d{4}$') AS INT) AS name_year,
            list(DISTINCT variable) AS held, list_distinct(list(time)) AS times
        FROM timed_slabs
        GROUP BY ALL
    )
)
