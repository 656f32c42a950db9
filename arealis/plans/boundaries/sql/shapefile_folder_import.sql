WITH features AS (
    SELECT layer, 27700 AS srid, ['geo_code', 'geo_label'] AS fields, [geo_code, geo_label] AS texts, geom
    FROM area_boundaries
    WHERE layer IN ('lsoa', 'msoa', 'lad') AND trim(geo_code, ' ') NOT LIKE 'N%'
    UNION ALL SELECT 'coastline', 27700, ['feature_id'], [feature_id::VARCHAR], geom FROM coastline
    UNION ALL SELECT 'country_shapes', 4326, ['feature_id', 'name_1'], [feature_id::VARCHAR, name_1], geom
    FROM country_shapes
    UNION ALL SELECT 'tv_regions', 4326, ['region_id', 'region_nam', 'macro_name'],
                     [region_id::VARCHAR, region_name, macro_name], geom
    FROM tv_regions
), cells AS (
    SELECT layer, srid, unnest(fields) AS field, generate_subscripts(fields, 1)::INT AS position,
           nullif(trim(unnest(texts), ' '), '') AS value, coalesce(len(flatten(flatten(geom))), 0) AS n_vertices
    FROM features
)
SELECT layer, field, position, if(ends_with(field, '_id'), 'bigint', 'string') AS field_type,
       count(*) - count(value) AS n_null, count(DISTINCT value) AS n_distinct, srid, count(*) AS n_features,
       sum(n_vertices)::BIGINT AS n_vertices
FROM cells
GROUP BY ALL
