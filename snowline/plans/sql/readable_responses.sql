-- The latest readable body of every request that has one.
SELECT *
FROM (SELECT *, if(json_valid(body), body, NULL) -> 'data' AS data FROM projection_documents)
WHERE json_type(data -> 'minMaxModelValues') = 'ARRAY' AND json_type(data -> 'modelValues') = 'ARRAY'
  AND json_type(data -> 'obsValues') = 'ARRAY'
QUALIFY row_number() OVER (PARTITION BY area_id, variable, scenario ORDER BY fetched_at DESC) = 1
