-- uses: shape_edges
WITH rings AS (
    SELECT id, p, count_if(x1 != x2 OR y1 != y2) + 1 AS vertices FROM shape_edges WHERE layer = 'zone' GROUP BY id, p, r
), counts AS (
    SELECT id, max(p)::INT AS polygon_count, count(*)::INT AS ring_count, sum(vertices)::INT AS vertex_count
    FROM rings
    GROUP BY id
)
SELECT
    feature_id,
    repeat('0', 4 - length(zone_number::VARCHAR)) || zone_number AS zone_code,
    if(languages[2] = 'nor' AND languages[1] IS DISTINCT FROM 'nor', names[2], names[1]) AS zone_name,
    CASE WHEN zone_number IS NULL THEN 'no_number' WHEN id IS NULL THEN 'bad_geometry' ELSE 'ok' END AS status,
    polygon_count, ring_count, vertex_count
FROM zones LEFT JOIN counts ON id = feature_id AND zone_number IS NOT NULL
