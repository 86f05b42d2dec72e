-- uses: expected_requests, readable_responses, area_file_keys
WITH answers AS MATERIALIZED (
    SELECT row_number() OVER () AS request, *
    FROM expected_requests JOIN readable_responses USING (area_id, variable, scenario)
), bands AS (
    SELECT request, e[1] AS year, e[2] AS min, e[3] AS max
    FROM (SELECT request, unnest((data -> 'minMaxModelValues')::DOUBLE[][]) AS e FROM answers)
), models AS (
    SELECT request, e[1] AS year, e[2] AS model
    FROM (SELECT request, unnest((data -> 'modelValues')::DOUBLE[][]) AS e FROM answers)
), observations AS (
    SELECT request, e[1] AS year, e[2] AS obs
    FROM (SELECT request, unnest((data -> 'obsValues')::DOUBLE[][]) AS e FROM answers)
)
SELECT
    file_key, area_id, area, area_code, if(variable = 'air_temperature', 'temperature', 'precipitation') AS type,
    scenario, year::INT AS year, min, max, model, obs
FROM bands FULL JOIN models USING (request, year) FULL JOIN observations USING (request, year)
JOIN answers USING (request) JOIN area_file_keys USING (area_id)
WHERE year IS NOT NULL
