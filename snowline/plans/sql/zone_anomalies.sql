-- uses: zone_years
SELECT
    *, avg(value) FILTER (year BETWEEN 1961 AND 1990) OVER (PARTITION BY zone_code, type) AS normal,
    value - normal AS anomaly, rank() OVER (PARTITION BY zone_code, type ORDER BY value DESC)::INT AS year_rank
FROM zone_years
