-- uses: cell_rows, meeting_shapes
WITH RECURSIVE links AS (
    SELECT a.cell_id, a.population, b.cell_id AS neighbour
    FROM meeting_shapes JOIN cell_rows a ON a.row_id = cell_row JOIN cell_rows b ON layer = 'cell' AND b.row_id = id
    WHERE a.population >= 50 AND b.population >= 50
), reached AS (
    SELECT cell_id, cell_id AS origin FROM links
    UNION SELECT neighbour, origin FROM reached JOIN links USING (cell_id) WHERE origin < neighbour
), members AS (
    SELECT *
    FROM (SELECT cell_id, min(origin) AS settlement_id FROM reached GROUP BY cell_id)
    JOIN (SELECT cell_id, max(population) AS population FROM links GROUP BY cell_id) USING (cell_id)
)
SELECT
    cell_id, settlement_id, count(*) OVER settlement AS cell_count,
    (sum(population) OVER settlement)::BIGINT AS settlement_population,
    first(cell_id) OVER (settlement ORDER BY population DESC, cell_id) AS top_cell_id
FROM members
WINDOW settlement AS (PARTITION BY settlement_id)
