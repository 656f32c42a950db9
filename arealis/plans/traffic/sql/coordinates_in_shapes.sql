-- Every traffic coordinate with each boundary and television region that strictly contains it.
-- uses: home_sessions, ring_edges, grid_in_degrees
WITH edges AS (
    SELECT * FROM ring_edges WHERE layer = 'region'
    UNION ALL
    SELECT shape_id, layer, a.longitude, a.latitude, b.longitude, b.latitude
    FROM ring_edges
    JOIN grid_in_degrees a ON a.easting = x0 AND a.northing = y0
    JOIN grid_in_degrees b ON b.easting = x1 AND b.northing = y1
    WHERE layer <> 'region'
), tests AS (
    SELECT x, y, layer, shape_id, x1 - x0 AS dx, y1 - y0 AS dy,
           least(1, greatest(0, ((x - x0) * dx + (y - y0) * dy) / nullif(dx * dx + dy * dy, 0))) AS along,
           sqrt((x - x0 - along * dx) ^ 2 + (y - y0 - along * dy) ^ 2) <= 1e-11 AS touches,
           (y0 > y) <> (y1 > y) AND x < x0 + (y - y0) * dx / dy AS crosses
    FROM (SELECT DISTINCT x, y FROM home_sessions) JOIN edges ON y BETWEEN least(y0, y1) AND greatest(y0, y1)
    WHERE x <> 0 OR y <> 0
)
SELECT x, y, layer, shape_id FROM tests GROUP BY ALL HAVING count_if(crosses) % 2 = 1 AND NOT bool_or(touches)
