-- Every edge of every boundary and television region, as stored.
WITH shapes AS (
    SELECT geo_code AS shape_id, layer, geom FROM area_boundaries
    UNION ALL SELECT region_id::VARCHAR, 'region', geom FROM tv_regions
), rings AS (
    SELECT shape_id, layer, unnest(flatten(geom)) AS ring FROM shapes
)
SELECT shape_id, layer, a.x AS x0, a.y AS y0, b.x AS x1, b.y AS y1
FROM (SELECT shape_id, layer, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings)
