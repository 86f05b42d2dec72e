-- uses: change_map
WITH RECURSIVE losers AS (
    SELECT x, y, diff_abs, row_number() OVER (ORDER BY y, x) AS node
    FROM change_map
    WHERE type = 'ski_days' AND isfinite(diff_abs) AND diff_abs <= -20
), links AS (
    SELECT a.node, b.node AS neighbour FROM losers a JOIN losers b ON (a.x - b.x) ^ 2 + (a.y - b.y) ^ 2 <= 1500 ^ 2
), reached AS (
    SELECT node, node AS origin FROM links GROUP BY node HAVING node = min(neighbour)
    UNION SELECT neighbour, origin FROM reached JOIN links USING (node) WHERE origin < neighbour
)
SELECT
    x, y, arg_min(x, node) OVER region AS region_x, arg_min(y, node) OVER region AS region_y,
    count(*) OVER region AS point_count, avg(diff_abs) OVER region AS mean_change
FROM losers JOIN (SELECT node, min(origin) AS origin FROM reached GROUP BY node) USING (node)
WINDOW region AS (PARTITION BY origin)
