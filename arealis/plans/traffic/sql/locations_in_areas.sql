-- uses: traffic_locations, coordinates_in_shapes
WITH inside AS (
    SELECT shape_id AS geo_code, layer, location_id, city
    FROM traffic_locations JOIN coordinates_in_shapes ON x = longitude AND y = latitude
)
SELECT geo_code, layer, location_id, city FROM area_boundaries LEFT JOIN inside USING (geo_code, layer)
