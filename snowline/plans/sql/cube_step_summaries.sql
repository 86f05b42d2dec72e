-- uses: decode_cubes
SELECT
    path, variable, time, count(*) AS point_count, count(value) AS valid_count,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM decode_cubes
GROUP BY ALL
