-- Every pair of a cell row and a zone or cell row that share a point.
-- uses: shape_edges
WITH edges AS (
    SELECT * FROM shape_edges WHERE layer != 'land'
), crossing AS (
    SELECT a.id AS cell_row, b.layer, b.id
    FROM edges a JOIN edges b ON a.south <= b.north AND b.south <= a.north AND a.west <= b.east AND b.west <= a.east
    WHERE a.layer = 'cell'
      AND sign((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1))
        * sign((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1)) <= 0
      AND sign((b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1))
        * sign((b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1)) <= 0
), nested AS (
    SELECT a.layer AS inner_layer, a.id AS inner_id, b.layer AS outer_layer, b.id AS outer_id
    FROM edges a JOIN edges b ON a.y1 >= b.south AND a.y1 < b.north
    WHERE a.v = 1 AND a.x1 < b.x1 + (a.y1 - b.y1) / (b.y2 - b.y1) * (b.x2 - b.x1)
    GROUP BY a.layer, a.id, a.p, a.r, b.layer, b.id, b.p
    HAVING count(*) % 2 = 1
)
SELECT * FROM crossing
UNION SELECT inner_id, outer_layer, outer_id FROM nested WHERE inner_layer = 'cell'
UNION SELECT outer_id, inner_layer, inner_id FROM nested WHERE outer_layer = 'cell'
