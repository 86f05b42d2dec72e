-- uses: rank_zone_cells
SELECT
    zone_code, count(*) AS cell_count, total::BIGINT AS population,
    coalesce(sum(population_male), 0)::BIGINT AS population_male,
    coalesce(sum(population_female), 0)::BIGINT AS population_female,
    sum(age * people) / nullif(sum(people) FILTER (age IS NOT NULL), 0) AS average_age,
    max(people / total) FILTER (rank = 1 AND total > 0) AS top_cell_share,
    min(rank) FILTER (2 * running >= total AND total > 0) AS cells_for_half
FROM (
    SELECT
        *, population AS people, if(isfinite(average_age), average_age, NULL) AS age,
        sum(population) OVER (PARTITION BY zone_code) AS total,
        sum(population) OVER (PARTITION BY zone_code ORDER BY rank) AS running
    FROM rank_zone_cells
)
GROUP BY zone_code, total
