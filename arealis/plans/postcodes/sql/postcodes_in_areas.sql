-- uses: located_postcodes, ring_edges
WITH points AS (
    SELECT DISTINCT easting AS x, northing AS y FROM located_postcodes
), tests AS (
    SELECT x, y, shape_id, x1 - x0 AS dx, y1 - y0 AS dy,
           least(1, greatest(0, ((x - x0) * dx + (y - y0) * dy) / nullif(dx * dx + dy * dy, 0))) AS along,
           sqrt((x - x0 - along * dx) ^ 2 + (y - y0 - along * dy) ^ 2) <= 1e-6 AS touches,
           (y0 > y) <> (y1 > y) AND x < x0 + (y - y0) * dx / dy AS crosses
    FROM points JOIN ring_edges ON y BETWEEN least(y0, y1) - 1e-6 AND greatest(y0, y1) + 1e-6
    WHERE layer = 'lsoa'
), inside AS (
    SELECT x AS easting, y AS northing, shape_id AS geo_id
    FROM tests
    GROUP BY x, y, shape_id
    HAVING count_if(crosses) % 2 = 1 AND NOT bool_or(touches)
)
SELECT DISTINCT postcode, easting, northing, geo_id, geo_label AS geo_name
FROM located_postcodes LEFT JOIN inside USING (easting, northing) LEFT JOIN area_boundaries ON geo_code = geo_id
