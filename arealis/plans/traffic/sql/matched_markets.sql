-- A district's centroid is taken here from its shells less its holes, which is exact unless its rings cross.
-- uses: home_sessions, coordinates_in_shapes, grid_in_degrees, ring_edges
WITH weekly AS (
    SELECT shape_id AS ladcd, (session_date - DATE '2021-01-04') // 7 AS week, sum(sessions) AS sessions
    FROM home_sessions JOIN coordinates_in_shapes USING (x, y)
    WHERE layer = 'lad' AND session_date BETWEEN DATE '2021-01-04' AND DATE '2022-12-25'
    GROUP BY ALL
), series AS (
    SELECT ladcd, week, coalesce(sessions, 0) AS n
    FROM (SELECT ladcd, unnest(range(103)) AS week FROM (SELECT DISTINCT ladcd FROM weekly))
    LEFT JOIN weekly USING (ladcd, week)
    QUALIFY min(n) OVER (PARTITION BY ladcd) < max(n) OVER (PARTITION BY ladcd)
), rings AS (
    SELECT ladcd, polygon_no, generate_subscripts(polygon, 1) AS ring_no, unnest(polygon) AS ring
    FROM (SELECT geo_code AS ladcd, generate_subscripts(geom, 1) AS polygon_no, unnest(geom) AS polygon
          FROM area_boundaries
          WHERE layer = 'lad')
), triangles AS (
    SELECT ladcd, (a.longitude + b.longitude) / 3 AS x, (a.latitude + b.latitude) / 3 AS y,
           a.longitude * b.latitude - b.longitude * a.latitude AS signed,
           signed * if(ring_no = 1, 1, -1) * sign(sum(signed) OVER (PARTITION BY ladcd, polygon_no, ring_no)) AS weight
    FROM (SELECT ladcd, polygon_no, ring_no, unnest(ring[:-2]) AS tail, unnest(ring[2:]) AS head FROM rings)
    JOIN grid_in_degrees a ON a.easting = tail.x AND a.northing = tail.y
    JOIN grid_in_degrees b ON b.easting = head.x AND b.northing = head.y
), regions AS (
    SELECT ladcd, shape_id
    FROM (SELECT ladcd, weighted_avg(x, weight) AS x, weighted_avg(y, weight) AS y FROM triangles GROUP BY ladcd)
    JOIN ring_edges ON layer = 'region' AND (y0 > y) <> (y1 > y) AND x < x0 + (y - y0) * (x1 - x0) / (y1 - y0)
    GROUP BY ALL HAVING count(*) % 2 = 1
), pairs AS (
    SELECT own.ladcd, other.ladcd AS control_id, corr(own.n, other.n) AS correlation,
           sum(own.n) / sum(other.n) AS size_ratio
    FROM series own JOIN series other USING (week)
    WHERE own.ladcd <> other.ladcd
    GROUP BY ALL
)
SELECT ladcd, (row_number() OVER (PARTITION BY ladcd ORDER BY round(correlation, 9) DESC, control_id))::INT AS position,
       control_id, correlation, size_ratio
FROM pairs
ANTI JOIN (SELECT a.ladcd, b.ladcd AS control_id FROM regions a JOIN regions b USING (shape_id))
    USING (ladcd, control_id)
QUALIFY position <= 3
