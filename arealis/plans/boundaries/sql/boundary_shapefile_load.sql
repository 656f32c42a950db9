-- uses: ring_edges
WITH measured AS (
    SELECT shape_id AS geo_code, layer, min(x0) AS min_x, min(y0) AS min_y, max(x0) AS max_x, max(y0) AS max_y,
           sum(list_distance([x0, y0], [x1, y1])) AS length_m
    FROM ring_edges
    GROUP BY ALL
)
SELECT geo_code, layer, nullif(trim(geo_label, ' '), '') AS geo_label,
       coalesce(len(flatten(geom)), 0)::INT AS n_rings, coalesce(len(flatten(flatten(geom))), 0)::INT AS n_vertices,
       min_x, min_y, max_x, max_y, coalesce(length_m, 0) AS length_m
FROM area_boundaries LEFT JOIN measured USING (geo_code, layer)
