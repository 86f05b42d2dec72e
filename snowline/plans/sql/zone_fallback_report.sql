-- uses: zone_timeseries
SELECT
    zone_code, type, count(*) AS year_count, count(*) FILTER (rank > 1) AS fallback_years, max(rank) AS worst_rank,
    count(DISTINCT cell_id) AS cell_count, count(*) FILTER (cell_id != earlier) AS switch_count,
    count(*) FILTER (value = 0) AS zero_years
FROM (
    SELECT *, lag(cell_id) OVER (PARTITION BY zone_code, type ORDER BY year) AS earlier
    FROM zone_timeseries
    WHERE value IS NOT NULL
)
GROUP BY zone_code, type
